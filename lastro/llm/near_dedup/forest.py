"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a separate slice of its MinHash signature. Sorted by label, a tree's documents are
the leaves of a prefix tree, and those with the longest common prefix are adjacent. The sort is range partitioned, so
even a prefix shared by a third of all documents is spread over many tasks, each of which scans a sliding window.

A region is the shallowest subtree at `min_depth` or deeper with at most `region_size` documents. The depth is thus
adaptive: it stays at `min_depth` where the forest is sparse and increases in an oversized bucket (a `crowd`), which is
a subtree at `min_depth` with more than `region_size` documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, lit, max_by, struct, substring

from lastro.llm.batches import (
    Batches,
    to_binary_array,
    get_data_buffer,
    map_arrow_partitions,
)
from lastro.llm.joins import join_lookup
from lastro.llm.near_dedup.shingles import SimilarityConfig
from lastro.operators.combine import union_all
from lastro.runtime import materialize

DIGIT_DTYPE = np.dtype("<u2")

# Each row records either a document's `neighbour` and their common prefix length (`depth`),
# or its membership in an oversized bucket (`crowd`) and the `depth` of its region.
CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "neighbour": pa.int64(),
        "crowd": pa.binary(),
        "depth": pa.int64(),
    }
)


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. The defaults suit similarity thresholds of 0.8 and above."""

    trees: int = 20
    min_depth: int = 4
    max_depth: int = 12
    region_size: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_depth <= self.max_depth
            and 1 <= self.trees < 1 << 16
            and self.region_size >= 2
        ):
            raise ValueError(f"{self} is not a possible forest.")

    @property
    def digits(self) -> int:
        """The number of MinHash values in a signature."""
        return self.trees * self.max_depth

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets this similar share no `min_depth` prefix (4e-7 at 0.85 by default)."""
        return (1 - jaccard**self.min_depth) ** self.trees


def search(
    signatures: DataFrame, forest: LshForest, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs of `high` and `low` ids, and the ids of the documents in oversized buckets.

    Expects the columns `doc_id`, `n_shingles` and `signature`.

    In regular buckets, each document is paired with its few neighbours in every tree. In oversized buckets it is
    paired with the neighbour that shares the most digits across all trees, and with each bucket's hub. In both cases
    the number of pairs is linear in the number of documents. Some near-duplicate pairs in oversized buckets may be
    missed; `crowds.find_cross_component_pairs` finds those.
    """
    label_bytes = forest.max_depth * DIGIT_DTYPE.itemsize
    labels = [
        concat(
            lit(tree.to_bytes(DIGIT_DTYPE.itemsize)),
            substring("signature", tree * label_bytes + 1, label_bytes),
        )
        for tree in range(forest.trees)
    ]
    leaves = signatures.select(
        "doc_id", "n_shingles", explode(array(*labels)).alias("label")
    )
    sorted_leaves = leaves.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    candidates = materialize(
        map_arrow_partitions(
            sorted_leaves,
            lambda batches: _scan_leaves(batches, forest, similarity),
            CANDIDATE_SCHEMA,
        )
    )

    neighbours = candidates.filter("neighbour IS NOT NULL")
    shared_digits = (
        neighbours.filter("crowd IS NOT NULL")
        .groupBy("doc_id", "neighbour")
        .agg(F.sum("depth").alias("digits"))
    )
    nearest = shared_digits.groupBy("doc_id").agg(
        max_by("neighbour", struct("digits", "neighbour")).alias("neighbour")
    )
    hub_pairs = materialize(_pair_with_hubs(candidates.filter("neighbour IS NULL")))
    pairs = union_all(
        [
            neighbours.filter("crowd IS NULL").select("doc_id", "neighbour"),
            nearest,
            hub_pairs,
        ]
    )
    edge_exprs = [
        "greatest(doc_id, neighbour) AS high",
        "least(doc_id, neighbour) AS low",
    ]
    oversized_bucket_doc_ids = hub_pairs.selectExpr(
        "explode(array(doc_id, neighbour)) AS doc_id"
    ).distinct()
    return (
        pairs.selectExpr(*edge_exprs).filter("high != low").distinct(),
        oversized_bucket_doc_ids,
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member of an oversized bucket with its hub, the member with the greatest total region depth.

    Among many edited copies of one text, the hub is the original or the copy closest to it.
    """
    depths = (
        members.repartition("doc_id")
        .groupBy("doc_id", "crowd")
        .agg(F.max("depth").alias("depth"))
    )
    with_centrality = depths.withColumn(
        "centrality", F.sum("depth").over(Window.partitionBy("doc_id"))
    )
    hubs = with_centrality.groupBy("crowd").agg(
        max_by("doc_id", struct("centrality", "doc_id")).alias("neighbour")
    )
    return (
        join_lookup(members.select("doc_id", "crowd"), hubs, ["crowd"])
        .drop("crowd")
        .filter("doc_id != neighbour")
    )


def _scan_leaves(
    batches: Batches, forest: LshForest, similarity: SimilarityConfig
) -> Batches:
    """Scan one range partition of sorted leaves with a sliding window.

    The first and last subtrees may continue in adjacent partitions, so they are always treated as oversized.
    """
    carryover, at_boundary = None, True
    for batch in (batch for batch in batches if batch.num_rows):
        leaves = _Leaves(
            batch if carryover is None else pa.concat_batches([carryover, batch]),
            forest,
        )
        carryover_start = int(np.searchsorted(leaves.subtree, leaves.subtree[-1]))
        if len(leaves.ids) - carryover_start > forest.region_size:
            # Carry over enough rows for the next window to detect that this bucket is oversized.
            n_ready = len(leaves.ids)
            carryover_start = len(leaves.ids) - forest.region_size - 1
        else:
            n_ready = carryover_start
        yield from leaves.findings(n_ready, at_boundary, similarity)
        carryover = leaves.rows[carryover_start:]
        at_boundary = at_boundary and not n_ready
    if carryover is not None:
        yield from _Leaves(carryover, forest).findings(
            carryover.num_rows, True, similarity
        )


class _Leaves:
    """A window of consecutive leaves, with each leaf's subtree at `min_depth` and region depth."""

    def __init__(self, rows: pa.RecordBatch, forest: LshForest) -> None:
        self.rows, self.forest = rows, forest
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.labels = (
            get_data_buffer(rows["label"]).view(DIGIT_DTYPE).reshape(rows.num_rows, -1)
        )
        # Common prefix length of each leaf and the next, or -1 if the next is in another tree.
        self.shared = (
            np.logical_and.accumulate(self.labels[1:] == self.labels[:-1], axis=1).sum(
                axis=1
            )
            - 1
        )
        self.subtree = np.concatenate([[0], np.cumsum(self.shared < forest.min_depth)])
        # If `region_size + 1` consecutive leaves share a prefix, their regions must be deeper than that prefix.
        split_depths = np.minimum(
            self._shared_across(forest.region_size) + 1, forest.max_depth
        )
        self.depth = np.full(rows.num_rows, forest.min_depth)
        for offset in range(forest.region_size + 1):
            depth_view = self.depth[offset : offset + len(split_depths)]
            np.maximum(depth_view, split_depths, out=depth_view)

    def findings(
        self, count: int, at_boundary: bool, similarity: SimilarityConfig
    ) -> Batches:
        """Yield oversized bucket memberships and candidate pairs for the first `count` leaves."""
        oversized_mask = (
            np.bincount(self.subtree)[self.subtree] > self.forest.region_size
        )
        if at_boundary:
            oversized_mask |= self.subtree == 0
        members = np.flatnonzero(oversized_mask[:count])
        yield self._report(members, None, self.depth[members], True)
        for distance in range(1, self.forest.region_size):
            prefix_lengths = self._shared_across(distance)[:count]
            left = np.flatnonzero(prefix_lengths >= self.depth[: len(prefix_lengths)])
            sizes = np.sort([self.sizes[left], self.sizes[left + distance]], axis=0)
            left = left[similarity.reached(*sizes)]
            for is_oversized in (False, True) if distance == 1 else (False,):
                selected = left[oversized_mask[left] == is_oversized]
                yield self._report(
                    selected,
                    self.ids[selected + distance],
                    prefix_lengths[selected],
                    is_oversized,
                )

    def _shared_across(self, distance: int) -> np.ndarray:
        """Return the common prefix length of each leaf and the leaf `distance` positions after it."""
        count = max(len(self.ids) - distance, 0)
        return np.min(
            [self.shared[offset : offset + count] for offset in range(distance)], axis=0
        )

    def _report(
        self,
        indices: np.ndarray,
        neighbours: np.ndarray | None,
        depths: np.ndarray,
        is_oversized: bool,
    ) -> pa.RecordBatch:
        prefixes = self.labels[indices, : 1 + self.forest.min_depth]
        bucket_keys = (
            to_binary_array(prefixes)
            if is_oversized
            else pa.nulls(len(indices), pa.binary())
        )
        neighbours = (
            pa.nulls(len(indices), pa.int64()) if neighbours is None else neighbours
        )
        return pa.record_batch(
            [self.ids[indices], neighbours, bucket_keys, depths], CANDIDATE_SCHEMA
        )

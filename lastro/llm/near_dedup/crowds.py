"""Exact similarity join that finds the pairs the LSH forest missed in oversized buckets (crowds).

Only pairs from different components matter. Three filters prune the candidates without causing false negatives:

* The prefix filter (Chaudhuri et al., 2006): similar sets share one of their rarest shingles. Documents that have
  only a passage in common do not.
* The positional filter (Xiao et al., 2008): from that shingle on, both must have enough left to reach the threshold.
* The bitmap filter (Sandes et al., 2017): two sets differ in at least as many elements as their parity bitmaps do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lastro.llm.batches import (
    Batches,
    to_list_array,
    counts_to_parent_indices,
    map_arrow_partitions,
    iter_text_slices,
)
from lastro.llm.joins import join_lookup
from lastro.llm.near_dedup.shingles import (
    ShingleSets,
    SimilarityConfig,
    build_shingle_sets,
)
from lastro.runtime import materialize

PARITY_WORDS = 16
# Each shingle's posting list is salted into slices of about this many sets to limit join skew.
HOLDERS_PER_SLICE = 256

SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "component": pa.int64(),
        "size": pa.int64(),
        "parity": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def find_cross_component_pairs(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of `high` and `low` ids that include every near-duplicate pair across components.

    Expects the columns `doc_id`, `text` and `component`.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            sets = build_shingle_sets(texts, similarity.width)
            shingles = to_list_array(sets.hashes.view(np.int64), sets.sizes)
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    rows["component"],
                    sets.sizes,
                    _compute_parity_bits(sets),
                    shingles,
                ],
                SHINGLE_SET_SCHEMA,
            )

    sets = materialize(
        map_arrow_partitions(docs, shingle_batches, SHINGLE_SET_SCHEMA).withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    prefixes = materialize(
        _build_prefixes(sets, similarity).join(
            sets.select("set_id", "doc_id", "parity"), "set_id"
        )
    )

    # In any cross-component pair, at least one set is outside the component in which the shingle is most frequent.
    n_slices = ceil(col("holders") / HOLDERS_PER_SLICE)
    replicated = prefixes.filter("component != largest").withColumn(
        "slice", explode(sequence(lit(0), n_slices - 1))
    )
    salted = prefixes.withColumn("slice", pmod(xxhash64("set_id"), n_slices))
    hamming_distance = expr(
        " + ".join(
            f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
            for word in range(PARITY_WORDS)
        )
    )
    total_size = col("a.size") + col("b.size")
    max_overlap = least("a.left", "b.left")
    join_condition = (
        expr("a.shingle = b.shingle AND a.slice = b.slice")
        & expr("(b.component = b.largest OR a.component < b.component)")
        & similarity.reached(max_overlap, total_size - max_overlap)
        & similarity.reached(
            total_size - hamming_distance, total_size + hamming_distance
        )
    )
    pairs = replicated.alias("a").join(salted.alias("b").hint("merge"), join_condition)
    return pairs.selectExpr(
        "greatest(a.doc_id, b.doc_id) AS high", "least(a.doc_id, b.doc_id) AS low"
    ).distinct()


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's rarest cross-component shingles, with the number remaining from each one onward in `left`."""
    postings = sets.select(
        "set_id", "component", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            max_by("component", "count").alias("largest"),
            count("*").alias("parts"),
        )
        .filter("parts > 1")
        .drop("parts")
    )
    n_remaining = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("holders"), "shingle")
    )
    ranked = join_lookup(postings, shared_shingles, ["shingle"]).withColumn(
        "left", n_remaining.cast("bigint")
    )
    return ranked.filter(similarity.reached(col("left"), col("size")))


def _compute_parity_bits(sets: ShingleSets) -> pa.ListArray:
    """Return a parity bitmap per set, in which a bit is 1 if an odd number of the set's shingles hash to it."""
    n_bits = 64 * PARITY_WORDS
    n_sets = len(sets.sizes)
    counts = np.bincount(
        counts_to_parent_indices(sets.sizes) * n_bits
        + (sets.hashes % n_bits).astype(np.int64),
        minlength=n_sets * n_bits,
    )
    return to_list_array(
        np.packbits(counts % 2 == 1).view(np.int64), np.full(n_sets, PARITY_WORDS)
    )

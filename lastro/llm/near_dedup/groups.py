"""Group and drop near-duplicate documents.

1. Compute MinHash signatures in one pass over the texts. Documents with identical shingle sets are linked
   immediately, and only one representative continues to the next step.
2. Generate candidate pairs with the LSH forest, fetch their texts and verify each pair on its full shingle sets.
3. Contract the verified edges into connected components.
4. Run an exact search in the forest's oversized buckets to add any missing edges between components.

There are no false positives, and a pair is missed only if its documents share no bucket in any tree: see
`LshForest.miss_probability`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lastro.llm.batches import (
    Batches,
    to_binary_array,
    map_arrow_partitions,
    apply_text_udf,
    iter_text_slices,
    fill_null_texts,
)
from lastro.llm.joins import join_lookup, exclude_doc_ids
from lastro.llm.near_dedup.crowds import find_cross_component_pairs
from lastro.llm.near_dedup.forest import LshForest, search
from lastro.llm.near_dedup.shingles import SimilarityConfig, build_shingle_sets
from lastro.operators.graph import contract_to_stars
from lastro.runtime import materialize, materialize_as_parquet

EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})
DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_FOREST = LshForest()


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    forest: LshForest = DEFAULT_FOREST,
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Groups are the connected components of the similarity graph. A component's id is its smallest `doc_id`, and that
    document is the one kept.

    Only `doc_id` and `text` are read. A text that is null or has no words has no shingles and never matches.
    The threshold is inclusive. Rows with the same id are treated as one document that can match through any of their
    texts, and all of them are returned. A row with a null id never matches, has a null component and is kept.
    Empty input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize_as_parquet(
        _compute_signatures(docs, similarity, forest), "signatures"
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("low"), count("*").alias("copies")
    )
    eligible = join_lookup(
        eligible,
        representatives.filter("copies > 1").drop("copies"),
        ["fingerprint"],
        "left",
    )
    exact_edges = eligible.filter("doc_id != low").selectExpr("doc_id AS high", "low")

    pairs, oversized_bucket_doc_ids = search(
        eligible.filter("low IS NULL OR doc_id = low"), forest, similarity
    )
    pairs = materialize(pairs)
    candidate_ids = pairs.selectExpr("explode(array(high, low)) AS doc_id").distinct()
    texts = materialize(
        join_lookup(docs, candidate_ids, ["doc_id"], "left_semi").distinct()
    )
    star_edges = contract_to_stars(
        exact_edges.union(_verify_pairs(pairs, texts, similarity))
    )

    oversized_bucket_docs = _with_components(
        texts.join(oversized_bucket_doc_ids, "doc_id"), star_edges
    )
    missed_edges = materialize(
        _verify_pairs(
            find_cross_component_pairs(oversized_bucket_docs, similarity),
            texts,
            similarity,
        )
    )
    if not missed_edges.isEmpty():
        star_edges = contract_to_stars(star_edges.union(missed_edges))
    return _with_components(
        signatures.select("doc_id", "n_shingles"), star_edges
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    forest: LshForest = DEFAULT_FOREST,
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their original columns."""
    duplicate_ids = (
        group_near_duplicates(docs, similarity, forest)
        .filter("NOT kept")
        .select("doc_id")
    )
    return exclude_doc_ids(docs, duplicate_ids.distinct())


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, similarity.width)
        columns = [
            sets.sizes,
            pa.array(sets.fingerprints(), pa.binary()),
            to_binary_array(sets.min_hashes(forest.digits)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature"]
        )

    signature_struct = apply_text_udf(
        docs.sparkSession,
        "text",
        hash_texts,
        "n_shingles bigint, fingerprint binary, signature binary",
    )
    return docs.select("doc_id", signature_struct.alias("signed")).select(
        "doc_id", "signed.*"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity on the full shingle sets meets the threshold."""

    def verify_batches(batches: Batches) -> Batches:
        for rows, high_texts in iter_text_slices(batches):
            high_sets = build_shingle_sets(high_texts, similarity.width)
            low_sets = build_shingle_sets(
                fill_null_texts(rows["other_text"]), similarity.width
            )
            overlap = [
                len(np.intersect1d(*sets, assume_unique=True))
                for sets in zip(high_sets, low_sets, strict=True)
            ]
            overlap = np.array(overlap, np.int64)
            is_match = (overlap > 0) & similarity.reached(
                overlap, high_sets.sizes + low_sets.sizes - overlap
            )
            yield rows.select(EDGE_SCHEMA.names).filter(is_match)

    # Use sort-merge joins so that adaptive query execution can split the skewed partitions caused by hub documents.
    texts = texts.hint("merge")
    text_pairs = pairs.join(texts.toDF("high", "text"), "high").join(
        texts.toDF("low", "other_text"), "low"
    )
    return map_arrow_partitions(text_pairs, verify_batches, EDGE_SCHEMA)


def _with_components(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = join_lookup(
        df,
        star_edges.selectExpr("high AS doc_id", "low AS component"),
        ["doc_id"],
        "left",
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))

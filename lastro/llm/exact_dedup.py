"""Incremental exact deduplication of a corpus against a persistent digest index.

The index is a Parquet table bucketed and sorted by SHA-256. Each batch is reduced to its distinct digests, which are
filtered against the index with a sort-merge anti-join and appended. Only the batch is shuffled, never the index, and
no text is shuffled for comparison. The module uses only the DataFrame and SQL APIs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from lastro import filesystem
from lastro.llm.joins import join_lookup, exclude_doc_ids
from lastro.runtime import materialize, get_task_count


def text_digest() -> Column:
    """Return the SHA-256 digest of the UTF-8 `text` column. Null is hashed as the empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256))


class DigestIndex:
    """Index of every text seen so far: its `digest`, the `keep_id` of the retained row and the `batch` that added it.

    The index is stored in `folder` and persists across sessions. `buckets` only applies when the index is created;
    allow a few million texts per bucket. Batches must not be added concurrently.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        existing_paths = filesystem.glob_paths(spark, f"{folder}/buckets-*")
        self.buckets = (
            int(existing_paths[0].rpartition("-")[2])
            if existing_paths
            else buckets or get_task_count(spark)
        )
        location = filesystem.qualify_path(spark, f"{folder}/buckets-{self.buckets}")
        if not existing_paths:
            filesystem.create_file(spark, f"{location}/_CREATED")
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        )
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint, batch string) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}
            """,
            location=location,
        )

    def entries(self) -> DataFrame:
        """Refresh and return the index table."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests_df.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs_df: DataFrame, batch: str) -> DataFrame:
        """Index a batch of documents and flag which of its rows to keep.

        Among duplicates in the batch, the row with the largest `doc_id` is kept, unless an earlier batch contained the
        text. Adding a batch again under the same name is idempotent, whether the first run finished or was interrupted.

        Returns `doc_id`, `keep_id`, `group_size` (the number of rows in the batch with this text), `kept` and `digest`.

        Only `doc_id` and `text` are read. Texts are compared without normalisation, and null equals empty. Null ids
        rank lowest. If rows tie on both id and text, exactly one is kept. An empty batch is a no-op.
        """
        id_columns = [
            col("doc_id").cast("bigint"),
            monotonically_increasing_id().alias("row"),
        ]
        hashed_df = materialize(
            docs_df.select(*id_columns, text_digest().alias("digest"))
        )
        last_row = F.max(struct("doc_id", "row")).alias("last")
        groups_df = materialize(
            hashed_df.groupBy("digest").agg(last_row, count("*").alias("group_size"))
        )
        self._append(self.unseen(groups_df).select("digest", "last.doc_id", lit(batch)))

        indexed_df = groups_df.join(self.entries().hint("merge"), "digest")
        # Most texts are unique, so their group already identifies the row. Only duplicate groups are joined back.
        unique_df = indexed_df.filter("group_size = 1").select("*", "last.*")
        combined_df = unique_df.unionByName(
            join_lookup(hashed_df, indexed_df.filter("group_size > 1"), ["digest"])
        )
        is_kept = (col("batch") == batch) & (col("row") == col("last.row"))
        return combined_df.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def compact_to(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new folder, compacting the per-batch files into one file per bucket."""
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted

    def _append(self, entries_df: DataFrame) -> None:
        entries_df.repartition(self.buckets, "digest").write.insertInto(self.table)


def drop_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex, batch: str
) -> DataFrame:
    """Add a batch to the index and return the rows kept by `DigestIndex.add`, with all their columns."""
    flagged_df = materialize(index.add(docs_df, batch))
    duplicate_ids_df = flagged_df.filter("NOT kept").select("doc_id").distinct()
    retained_df = exclude_doc_ids(docs_df, duplicate_ids_df)
    # A null or non-unique id can match both a kept row and a dropped row.
    ambiguous_df = materialize(
        join_lookup(
            flagged_df.filter("kept").select("doc_id", "digest"),
            duplicate_ids_df,
            ["doc_id"],
            "left_semi",
        )
    )
    if ambiguous_df.isEmpty():
        return retained_df
    join_keys = ["doc_id", "digest"]
    keyed_df = docs_df.select(
        "doc_id", text_digest().alias("digest"), struct("*").alias("whole")
    )
    return retained_df.union(
        join_lookup(keyed_df, ambiguous_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("whole.*")
    )

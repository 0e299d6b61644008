"""Deterministic deduplication. Partial aggregation before the shuffle keeps large groups of duplicates cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, unhex, xxhash64

from lastro.functions.columns import eval_once, record, record_hash
from lastro.operators.combine import is_broadcastable


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's maximum row (nulls sort lowest), followed by any `aggregates`."""
    packed_df = df.withColumn("_row", eval_once(record(order_by)))
    grouped_df = packed_df.groupBy(*keys).agg(F.max("_row").alias("_kept"), *aggregates)
    return grouped_df.select(*keys, "_kept.*", *grouped_df.columns[len(keys) + 1 :])


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of each key's minimum row (nulls sort last)."""
    struct_fields = ", ".join(
        f"`{column}` IS NULL AS `_no_{column}`, `{column}`" for column in order_by
    )
    grouped_df = df.groupBy(*keys).agg(expr(f"min(struct({struct_fields})) AS _kept"))
    return grouped_df.selectExpr(*keys, *(f"_kept.`{column}`" for column in order_by))


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that match no existing row on the given string columns, using null-safe equality.

    The existing side is far larger, so only a 32-byte digest of each distinct record is shuffled. If the incoming
    side is small, its checksums are broadcast to drop non-matching existing rows in the scan stage.
    `incoming_df` is evaluated several times, so materialize it if it is expensive to compute.
    """
    if is_broadcastable(incoming_df):
        checksum = xxhash64(*columns).alias("_checksum")
        existing_df = existing_df.select("*", checksum).join(
            broadcast(incoming_df.select(checksum)), "_checksum", "left_semi"
        )
    digest = eval_once(unhex(record_hash(columns))).alias("_digest")
    existing_digests = existing_df.select(digest).distinct()
    return (
        incoming_df.select("*", digest)
        .join(existing_digests, "_digest", "left_anti")
        .drop("_digest")
    )

"""Helpers for joining results back to documents while avoiding data skew and oversized broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

from lastro.operators.combine import null_safe_join, salted_join
from lastro.runtime import materialize

# Maximum estimated table size for a broadcast join.
BROADCAST_BYTES = 32 << 20
# Per-row and per-column overhead in a broadcast hash table, excluding string and binary payloads.
ROW_BYTES = 48
COLUMN_BYTES = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join against a lookup table with a flat schema.

    The lookup table is materialized once and its size is estimated. A small table is broadcast to avoid shuffling
    `df`. Otherwise, skewed join keys are salted.
    """
    lookup_df = materialize(lookup_df)
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def exclude_doc_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`, regardless of other columns. `ids` must be distinct."""
    return anti_join_on_keys(docs_df, [docs_df["doc_id"]], ids.select("doc_id"))


def anti_join_on_keys(
    df: DataFrame, keys: Sequence[Column], excluded_df: DataFrame
) -> DataFrame:
    """Return the rows whose keys match no row of `excluded_df`, which must have distinct rows and one column per key.

    A small key set is broadcast. Otherwise, a sort-merge anti-join is used and adaptive query execution handles skew.
    """
    excluded_df = materialize(
        excluded_df.toDF(*(f"unwanted_{i}" for i in range(len(keys))))
    )
    strategy = (
        "broadcast" if _estimate_size_bytes(excluded_df) <= BROADCAST_BYTES else "merge"
    )
    join_conditions = [key.eqNullSafe(excluded_df[i]) for i, key in enumerate(keys)]
    return df.join(excluded_df.hint(strategy), join_conditions, "left_anti")


def _estimate_size_bytes(df: DataFrame) -> int:
    variable_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_size = lit(ROW_BYTES + COLUMN_BYTES * len(df.columns)).cast("bigint")
    return df.agg(F.sum(sum(variable_sizes, fixed_size))).first()[0] or 0

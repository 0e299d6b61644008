"""Union and join helpers that have no built-in Spark equivalent."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from lastro.runtime import materialize

# Maximum row count for broadcasting a table of a few fixed-width columns: well under 100 MB.
BROADCAST_ROWS = 2_000_000
# Maximum Bloom filter size in 64-bit words. Must be a power of two. Sized for up to a few million keys.
FILTER_WORDS = 2**18
# A join key with more rows than this is salted into buckets of about this size.
ROWS_PER_SLICE = 1_000_000
# Only the most frequent keys are salted, to bound the broadcast size. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Spark cannot hash types that contain a map or a variant.
UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant(?=[,>]|$)")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(
    dfs_by_name: Mapping[str, DataFrame], tag_col: str = "source"
) -> DataFrame:
    """Union DataFrames with `union_all`, prepending a column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` has few enough rows to broadcast a few fixed-width columns. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width columns and add a broadcast hint only if it is small.

    Use this when the other side of a join is expensive to shuffle, such as rows that hold whole files.
    """
    materialized_df = materialize(ids)
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose keys appear in `keys_df`, plus some false positives, without shuffling `df`.

    Use this before a join in which most rows have no match. Only the filter is broadcast, and its size is bounded:
    exceeding its capacity only raises the false positive rate.
    """
    key_hash = col("_checksum")
    word_idx = shiftright(key_hash, 32).bitwiseAND(FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_checksum, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    # Cast the keys to matching types, since equal values of different types can hash differently.
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    hashes_df = keys_df.select(xxhash64(*cast_keys).alias("_checksum"))
    filter_df = hashes_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return (
        df.withColumn("_checksum", xxhash64(*keys))
        .join(broadcast(filter_df), might_contain)
        .select(df.columns)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    busiest: int | None = None,
) -> DataFrame:
    """Run a `null_safe_join`, salting the hot keys of `df` to spread them across tasks.

    Adaptive query execution cannot split a skewed join when one side is aggregated on the join key, which is the
    usual way to attach a group aggregate to its rows. This function counts rows per key first, salts the rows of
    hot keys with a hash of their values, and replicates the matching lookup rows once per salt bucket.

    Pass `busiest`, an upper bound on the rows per key, to skip the count when no key can be hot.
    """
    if busiest is not None and busiest <= ROWS_PER_SLICE:
        return null_safe_join(df, lookup_df, keys, how)
    hot_keys_df = broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SLICE).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = coalesce("_slices", lit(1))
    hashable_cols = [
        name for name, dtype in df.dtypes if not UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    salted_df = null_safe_join(df, hot_keys_df, keys, "left").withColumn(
        "_slice", pmod(xxhash64(*hashable_cols), num_buckets)
    )
    replicated_df = null_safe_join(lookup_df, hot_keys_df, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(
        salted_df.drop("_slices"), replicated_df.drop("_slices"), [*keys, "_slice"], how
    ).drop("_slice")

"""Distributed row numbering and ranking, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from lastro.functions.columns import ColumnOrName
from lastro.operators.combine import salted_join
from lastro.runtime import materialize, materialize_as_parquet

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id above them.
ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, after: int = 0
) -> DataFrame:
    """Number the rows `after + 1`, `after + 2`, ... in the given order. The result is materialized in that order.

    The rows are range-partitioned, sorted and checkpointed, so losing an executor cannot change the numbering.
    Only one row count per partition is collected to the driver. Ties are broken by input partition id, which
    lets a large group of equal rows span multiple range partitions.
    """
    ordered = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    checkpointed = materialize(
        ordered.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", ROW_INDEX_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [after + 1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))],
        dtype=np.int64,
    )
    row_index = col("_slot").bitwiseAND((1 << ROW_INDEX_BITS) - 1)
    return checkpointed.withColumn(
        output_column, lit(offsets)[partition_id] + row_index
    ).drop("_slot")


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return a column's maximum value, or None. A top-1 query takes one stage, whereas an aggregation takes two."""
    first_row = df.select(column).orderBy(desc(column)).first()
    return first_row and first_row[0]


def least(df: DataFrame, column: str) -> Any:
    """Return a column's minimum value, or None."""
    first_row = df.select(column).orderBy(asc_nulls_last(column)).first()
    return first_row and first_row[0]


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 if there is none. New ids continue after this value."""
    return get_max_value(df, "id") or 0


def rank_descending(
    df: DataFrame, value_column: str, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending value within each group: 1 plus the number of rows with a greater value.

    Equivalent to the `rank` window function, but no group or set of tied rows has to fit in a single task.

    An untied row's rank follows from its row number, so only tied values need a lookup. The lookups are materialized
    so Spark knows their size: as long as they are under the broadcast threshold, the sorted rows are not reshuffled.
    """
    numbered = add_row_numbers(df, [*within, desc(value_column)], "_position")
    min_position = F.min("_position")
    size = count("*").alias("_size")
    ties = materialize_as_parquet(
        numbered.groupBy(*within, value_column)
        .agg(min_position.alias("_tied_at"), size)
        .filter("_size > 1"),
        "ties",
    )
    ranked = salted_join(
        numbered,
        ties.drop("_size"),
        [*within, value_column],
        "left",
        busiest=get_max_value(ties, "_size") or 1,
    )
    rank = coalesce("_tied_at", "_position")
    if within:
        group_offsets = materialize_as_parquet(
            numbered.groupBy(*within).agg(min_position.alias("_start"), size), "starts"
        )
        ranked = salted_join(
            ranked,
            group_offsets.drop("_size"),
            within,
            busiest=get_max_value(group_offsets, "_size"),
        )
        rank = rank - col("_start") + 1
    return ranked.withColumn(output_column, rank).drop(
        "_position", "_tied_at", "_start"
    )

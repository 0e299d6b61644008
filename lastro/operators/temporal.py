"""Temporal joins, implemented as one sort per key instead of a range join, and date spines.

All inputs must be unique by key and day, so each key has a bounded number of rows and the work scales linearly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, least, lit, sequence, when

from lastro.functions.columns import record
from lastro.functions.dates import date_literal
from lastro.operators.combine import union_all
from lastro.operators.history import END, START_DATE_COLUMN


def as_of(
    df: DataFrame,
    key: str,
    date_column: str,
    states: Mapping[str, DataFrame],
    state_date_column: str,
) -> DataFrame:
    """Add a struct column per named table with its latest record on or before each row's date, or null."""
    probes = df.withColumns({"_day": col(date_column), "_probe": lit(True)})
    timeline = union_all([probes, *_pack_as_structs(states, key, state_date_column)])
    window = (
        Window.partitionBy(key)
        .orderBy("_day", "_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in states}
    )
    return forward_filled.filter("_probe").drop("_day", "_probe")


def as_of_join(
    df: DataFrame, key: str, date_column: str, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a struct column per named history with the version valid on each row's date, or null."""
    latest = as_of(df, key, date_column, histories, START_DATE_COLUMN)
    return latest.withColumns(
        {
            name: when(_is_valid_through(name, date_column), col(name))
            for name in histories
        }
    )


def overlap(histories: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Intersect validity intervals, returning one row per period in which each history has one version of the key.

    The output has the key, `valid_from`, `valid_to` (null if all versions are open) and a struct per history.
    """
    window = Window.partitionBy(key).orderBy("_day")
    forward_filled = union_all(
        _pack_as_structs(histories, key, START_DATE_COLUMN)
    ).select(
        key,
        col("_day").alias("valid_from"),
        lag("_day").over(window).eqNullSafe(col("_day")).alias("_repeat"),
        *(
            F.last(name, ignorenulls=True).over(window).alias(name)
            for name in histories
        ),
    )
    for name in histories:
        forward_filled = forward_filled.filter(_is_valid_through(name, "valid_from"))
    end_dates = (col(name)[END] for name in histories)
    return (
        forward_filled.filter("NOT _repeat")
        .drop("_repeat")
        .withColumn("valid_to", least(*end_dates))
    )


def build_date_spine(
    spark: SparkSession, first: date, last: date, step: str = "1 day"
) -> DataFrame:
    """Return one `day` row per step from `first` through `last`, inclusive."""
    days = sequence(
        date_literal(first), date_literal(max(first, last)), expr(f"INTERVAL {step}")
    )
    return spark.range(1 if first <= last else 0, numPartitions=1).select(
        explode(days).alias("day")
    )


def _pack_as_structs(
    tables: Mapping[str, DataFrame], key: str, date_column: str
) -> Sequence[DataFrame]:
    return [
        table.select(
            key,
            col(date_column).alias("_day"),
            record(c for c in table.columns if c != key).alias(name),
        )
        for name, table in tables.items()
    ]


def _is_valid_through(version_column: str, date_column: str) -> Column:
    end_date = col(version_column)[END]
    return col(version_column).isNotNull() & (
        end_date.isNull() | (end_date >= col(date_column))
    )

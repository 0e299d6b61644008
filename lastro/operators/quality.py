"""Data quality checks: row validation, column profiling and key constraint metrics.

The metric functions return `metric` and `value` rows, which can be unioned into one report and one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    lead,
    lit,
    when,
    zeroifnull,
)

from lastro.functions.amounts import safe_divide
from lastro.operators.combine import union_all
from lastro.operators.history import END, START_DATE_COLUMN

# Metrics with these prefixes count violations and must be 0.
VIOLATION_PREFIXES = ("repeated_", "broken_", "orphan_")


class ConstraintViolation(RuntimeError):
    """Raised when a table fails a data quality check and is therefore not published."""


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split rows into those that pass every validation rule and those that do not.

    `rules` maps each rejection reason to the condition a valid row must satisfy. The first failed rule is reported.
    """
    accepted = df.filter(reduce(lambda left, right: left & right, rules.values()))
    reason = coalesce(
        *(
            when(condition, None).otherwise(reason)
            for reason, condition in rules.items()
        )
    )
    return ValidationResult(
        accepted, df.withColumn("reason", reason).filter("reason IS NOT NULL")
    )


def compute_fill_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank and filled values of each string column in a single pass."""
    count_exprs = ", ".join(
        f"struct('{column}' AS column_name, count(`{column}`) AS present, count_if(trim(`{column}`) = '') AS blank)"
        for column in columns
    )
    profile = df.selectExpr("count(*) AS total_rows", f"array({count_exprs}) AS counts")
    return (
        profile.selectExpr("total_rows", "inline(counts)")
        .selectExpr(
            "column_name",
            "total_rows",
            "total_rows - present AS null_rows",
            "blank AS blank_rows",
            "present - blank AS filled_rows",
        )
        .withColumn("filled_pct", safe_divide(col("filled_rows") * 100, "total_rows"))
    )


def compute_metrics(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one `metric` and `value` row for each named table-level aggregation."""
    totals = df.agg(
        *(aggregation.alias(name) for name, aggregation in aggregations.items())
    )
    return totals.unpivot([], list(aggregations), "metric", "value")


def compute_id_metrics(df: DataFrame) -> DataFrame:
    """Return the row count and the number of duplicate or null `id` values."""
    return compute_metrics(
        df, row_count=count("*"), repeated_ids=count("*") - count_distinct("id")
    )


def compute_interval_metrics(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count open versions, closed versions and versions with an invalid validity interval.

    A history is valid if each version ends the day before the next starts, and only the last is open.
    This rules out gaps, overlaps, duplicate versions and keys without exactly one open version.
    """
    next_start = lead(START_DATE_COLUMN).over(
        Window.partitionBy(*key).orderBy(START_DATE_COLUMN)
    )
    is_invalid = (col(END) < col(START_DATE_COLUMN)) | ~date_add(END, 1).eqNullSafe(
        next_start
    )
    return compute_metrics(
        versions.withColumn("_broken", is_invalid),
        open_versions=count_if(col(END).isNull()),
        closed_versions=count(END),
        broken_intervals=count_if("_broken"),
    )


def compute_foreign_key_metrics(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the null and orphaned values in each foreign key column that references a dimension's `id`.

    All columns are checked with one scan of the fact table and one shuffle of the distinct ids.
    """
    references = facts.unpivot([], list(dimensions), "key", "id").withColumn(
        "used", lit(1)
    )
    dimension_ids = (
        df.select(lit(column).alias("key"), "id", lit(1).alias("known"))
        for column, df in dimensions.items()
    )
    count_exprs = count("used").alias("uses"), count("known").alias("known")
    id_counts = (
        union_all([references, *dimension_ids]).groupBy("key", "id").agg(*count_exprs)
    )
    aggregations = {
        f"{check}_{column}": zeroifnull(
            F.sum(when((col("key") == column) & expr(predicate), col("uses")))
        )
        for column in dimensions
        for check, predicate in {
            "null": "id IS NULL",
            "orphan": "id IS NOT NULL AND known = 0",
        }.items()
    }
    return compute_metrics(id_counts, **aggregations)


def raise_on_violations(metrics: DataFrame, dataset_name: str) -> None:
    """Raise `ConstraintViolation` if any violation metric is non-zero."""
    violations = [
        row.asDict()
        for row in metrics.collect()
        if row.metric.startswith(VIOLATION_PREFIXES) and row.value
    ]
    if violations:
        raise ConstraintViolation(f"{dataset_name} failed its checks: {violations}")

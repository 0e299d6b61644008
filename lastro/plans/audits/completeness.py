"""Completeness, uniqueness and internal consistency checks on stored data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    struct,
    unhex,
    when,
    zeroifnull,
)

from lastro.functions.columns import record_hash
from lastro.functions.dates import parse_day, parse_period
from lastro.operators.combine import tagged_union
from lastro.operators.quality import compute_fill_rates
from lastro.operators.temporal import build_date_spine
from lastro.plans.ingest.backfill import FIRST_SNAPSHOT, LAST_SNAPSHOT
from lastro.schemas.feeds import FEEDS
from lastro.schemas.statements import LINE_ITEMS, SUBTOTALS, TOTAL_TYPE
from lastro.sources.tables import read_registry, read_statements, read_table

# The first quarter for which statements were published.
FIRST_PERIOD = date(2000, 3, 1)

# Subtotal differences up to this amount are treated as rounding rather than mismatches.
ROUNDING_TOLERANCE = Decimal("1.00")


def staging_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank and populated values for every business column of the six staging tables.

    A column whose fill rate drops to zero usually means that the API has renamed the field.
    """
    return tagged_union(
        {
            feed.name: compute_fill_rates(
                read_table(spark, data_dir, feed.table), feed.business_columns
            )
            for feed in FEEDS
        }
    )


def staging_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report institutions with duplicate records in a staging table, where records should be unique.

    Records are compared by hash, so all six tables share three aggregations over narrow rows.
    """
    hashed_df = tagged_union(
        {
            feed.name: read_table(spark, data_dir, feed.table).select(
                col(feed.root_column).alias("cnpj"),
                unhex(record_hash(feed.business_columns)).alias("digest"),
                col("data").cast("string"),
            )
            for feed in FEEDS
        }
    )
    counts_df = hashed_df.groupBy("source", "cnpj", "digest").agg(
        count("*").alias("rows"), count_distinct(struct("data")).alias("dates")
    )
    return (
        counts_df.filter("rows > 1")
        .groupBy("source", "cnpj")
        .agg(
            count("*").alias("duplicate_groups"),
            F.sum(col("rows") - 1).alias("surplus_rows"),
            F.max("rows").alias("largest_group"),
            F.sum(col("rows") - col("dates")).alias("exact_copies"),
        )
    )


def statement_subtotal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements whose line items do not sum to their subtotal, per period and subtotal.

    Checks involving a null line item are skipped, and differences up to 1.00 count as rounding. Many mismatches in one
    period suggest shifted columns in its report.
    """
    stack_args = ", ".join(
        f"'{subtotal}', CAST(abs({' - '.join(LINE_ITEMS[item] for item in (subtotal, *components))}) AS {TOTAL_TYPE})"
        for subtotal, components in SUBTOTALS.items()
    )
    statements = read_statements(spark, data_dir).withColumn(
        "period", parse_period("data")
    )
    gap = col("gap")
    return (
        statements.selectExpr(
            "period", f"stack({len(SUBTOTALS)}, {stack_args}) AS (subtotal, gap)"
        )
        .groupBy("period", "subtotal")
        .agg(
            count(gap).alias("checked"),
            count_if(gap.isNull()).alias("skipped"),
            count_if(gap > ROUNDING_TOLERANCE).alias("broken"),
            count_if((gap > 0) & (gap <= ROUNDING_TOLERANCE)).alias("rounded"),
            F.max(gap).alias("max_gap"),
        )
    )


def coverage(
    expected_df: DataFrame, loaded_df: DataFrame, label_format: str
) -> DataFrame:
    """Return each expected `day` with its formatted label and loaded row count."""
    counts_df = expected_df.join(loaded_df.groupBy("day").count(), "day", "left")
    return counts_df.select(
        "day",
        date_format("day", label_format).alias("label"),
        zeroifnull("count").alias("row_count"),
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, last_day: date = LAST_SNAPSHOT
) -> DataFrame:
    """List the registry snapshots and quarterly reports expected by `last_day`, labelled in their request date format.

    `gap_length` is the number of consecutive missing entries in the entry's gap, or 0 if the entry is loaded.
    """
    snapshot_dates_df = read_registry(spark, data_dir).select(
        parse_day("data").alias("day")
    )
    report_dates_df = read_statements(spark, data_dir).select(
        parse_period("data").alias("day")
    )
    coverage_df = tagged_union(
        {
            "registry": coverage(
                build_date_spine(spark, FIRST_SNAPSHOT, last_day),
                snapshot_dates_df,
                "MM-dd-yyyy",
            ),
            "statements": coverage(
                build_date_spine(spark, FIRST_PERIOD, last_day, "3 months"),
                report_dates_df,
                "MM/yyyy",
            ),
        },
        "series",
    )
    is_missing = col("row_count") == 0
    runs_df = coverage_df.withColumn(
        "run", count_if(~is_missing).over(Window.partitionBy("series").orderBy("day"))
    )
    gap_length = when(
        is_missing, count_if(is_missing).over(Window.partitionBy("series", "run"))
    ).otherwise(0)
    return runs_df.withColumn("gap_length", gap_length.cast("int")).drop("run")

"""Analytical queries over the company history dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    median,
    sequence,
    trunc,
    when,
)

from lastro.functions.dates import date_literal
from lastro.functions.tax_ids import extract_root
from lastro.operators.history import END, START_DATE_COLUMN, filter_changed_rows
from lastro.operators.temporal import overlap
from lastro.plans.addresses.dimension import HEAD_OFFICE, build_head_office_history
from lastro.plans.companies.dimension import build_company_history
from lastro.sources.tables import read_head_offices, read_registry

# First and last complete quarters covered by the registry snapshots.
FIRST_QUARTER_END = date(2017, 3, 31)
LAST_QUARTER_END = date(2024, 3, 31)


def get_companies_by_root(companies: DataFrame, *columns: str) -> DataFrame:
    """Return company versions keyed by `root`, the join key to addresses and statements."""
    return companies.select(
        extract_root("cnpj").alias("root"), START_DATE_COLUMN, END, *columns
    )


def get_head_offices_by_root(addresses: DataFrame, *columns: str) -> DataFrame:
    """Return head-office address versions keyed by `root` (named `cnpj` in the feeds)."""
    head_offices = addresses.filter(col("address_type") == HEAD_OFFICE)
    return head_offices.select(
        col("cnpj").alias("root"), START_DATE_COLUMN, END, *columns
    )


def build_timeline(companies: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per interval in which both a company and its head-office address were unchanged."""
    company_columns = ("registration_name", "legal_status")
    address_columns = ("street", "number", "city", "state")
    histories = {
        "company": get_companies_by_root(companies, "cnpj", *company_columns),
        "address": get_head_offices_by_root(addresses, *address_columns),
    }
    return overlap(histories, "root").select(
        "company.cnpj",
        "valid_from",
        "valid_to",
        *(f"company.{column}" for column in company_columns),
        *(f"address.{column}" for column in address_columns),
    )


def count_companies_by_quarter(
    companies: DataFrame, first_quarter_end: date, last_quarter_end: date
) -> DataFrame:
    """Count total and new companies at each quarter end by entity type, control type and legal status.

    Versions are pre-aggregated by quarter range, so only the counts are exploded to one row per quarter.
    """
    group_columns = ["entity_type", "control_type", "legal_status"]
    next_start = date_add(END, 1)
    quarter_ranges = companies.select(
        *group_columns,
        _quarter_start(F.min(START_DATE_COLUMN).over(Window.partitionBy("cnpj"))).alias(
            "entered"
        ),
        greatest(
            _quarter_start(col(START_DATE_COLUMN)),
            _quarter_start(date_literal(first_quarter_end)),
        ).alias("first"),
        least(
            add_months(_quarter_start(next_start), -3),
            _quarter_start(date_literal(last_quarter_end)),
        ).alias("last"),
    )
    range_counts = (
        quarter_ranges.filter("first <= last")
        .groupBy(*group_columns, "first", "last")
        .agg(
            count("*").alias("versions"),
            count_if(col("entered") == col("first")).alias("entering"),
        )
    )
    quarters = range_counts.withColumn(
        "quarter", explode(sequence("first", "last", expr("INTERVAL 3 MONTHS")))
    )
    return quarters.groupBy(
        last_day(add_months("quarter", 2)).alias("quarter_end"), *group_columns
    ).agg(
        F.sum("versions").alias("institutions"),
        F.sum(when(col("quarter") == col("first"), col("entering")).otherwise(0)).alias(
            "newcomers"
        ),
    )


def transitions(companies: DataFrame) -> DataFrame:
    """Aggregate legal status changes by (from, to) pair, with the days spent in the previous status.

    The exact median keeps one counter per distinct duration, so its memory use is bounded by the date range.
    """
    status_periods = filter_changed_rows(
        companies.filter("legal_status IS NOT NULL"),
        ["cnpj"],
        START_DATE_COLUMN,
        ["legal_status"],
    )
    company_window = Window.partitionBy("cnpj").orderBy(START_DATE_COLUMN)
    status_changes = status_periods.select(
        "cnpj",
        col("legal_status").alias("from_status"),
        lead("legal_status").over(company_window).alias("to_status"),
        datediff(lead(START_DATE_COLUMN).over(company_window), START_DATE_COLUMN).alias(
            "days"
        ),
    )
    return (
        status_changes.filter("to_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("cnpj").alias("companies"),
            avg("days").alias("mean_days"),
            median("days").alias("median_days"),
        )
    )


def company_address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each institution's company and head-office address histories into one timeline.

    A new row starts whenever either history changes. Dates covered by only one history are excluded.
    """
    companies = build_company_history(read_registry(spark, data_dir))
    return build_timeline(
        companies, build_head_office_history(read_head_offices(spark, data_dir))
    )


def institutions_by_quarter(
    spark: SparkSession, data_dir: str, last_quarter_end: date = LAST_QUARTER_END
) -> DataFrame:
    """Return point-in-time counts of supervised institutions at each quarter end.

    One row per quarter, entity type, control type and status; `newcomers` counts those first listed in that quarter.
    """
    return count_companies_by_quarter(
        build_company_history(read_registry(spark, data_dir)),
        FIRST_QUARTER_END,
        last_quarter_end,
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise legal status transitions and the time spent in a status before each change.

    A company's current status is still open, so it is excluded from the durations.
    """
    return transitions(build_company_history(read_registry(spark, data_dir)))


def _quarter_start(day: Column) -> Column:
    return trunc(day, "quarter")

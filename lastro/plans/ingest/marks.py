"""Load watermarks per target, and the backlog of staged rows past each watermark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from lastro.functions.dates import parse_day
from lastro.operators.combine import union_all
from lastro.runtime import materialize
from lastro.schemas.feeds import BRANCHES, REGISTRY
from lastro.schemas.star import LOAD_LOG
from lastro.sinks.load_log import (
    BRANCH_LOAD,
    COMPANY_LOAD,
    HEAD_OFFICE_LOAD,
    LoadTarget,
    get_load_dates,
)
from lastro.sources.tables import read_head_offices, read_table
from lastro.warehouse import Warehouse


def get_staged_days(spark: SparkSession, data_dir: str) -> dict[LoadTarget, DataFrame]:
    """Map each incremental target to the `day` of each of its staged rows (null for rows without a valid date)."""
    parsed_day = parse_day("data").alias("day")
    return {
        HEAD_OFFICE_LOAD: read_head_offices(spark, data_dir).select(
            col("data").cast("date").alias("day")
        ),
        BRANCH_LOAD: read_table(spark, data_dir, BRANCHES.table).select(parsed_day),
        COMPANY_LOAD: read_table(spark, data_dir, REGISTRY.table).select(parsed_day),
    }


def compute_backlog(
    staged_days: DataFrame, load_log: DataFrame, target: LoadTarget
) -> DataFrame:
    """Return one row with the target's current watermark, pending row count and watermark after loading."""
    watermark = get_load_dates(load_log, target).agg(F.max("load_date")).scalar()
    pending_day = when(watermark.isNull() | (col("day") > watermark), col("day"))
    backlog_stats = staged_days.select("day", pending_day.alias("pending_day")).agg(
        count("pending_day").alias("pending_rows"),
        count_if(col("day").isNull()).alias("undated_rows"),
        F.max("pending_day").alias("latest_day"),
    )
    return backlog_stats.select(
        lit(target.table_name).alias("table_name"),
        lit(target.data_type).alias("data_type"),
        watermark.alias("old_mark"),
        "pending_rows",
        "undated_rows",
        coalesce("latest_day", watermark).alias("new_mark"),
    )


def advance_watermarks(
    days_by_target: Mapping[LoadTarget, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Compute each target's backlog and log a new watermark if rows are pending. Watermarks never decrease."""
    load_log = warehouse.log.read()
    backlogs = materialize(
        union_all(
            compute_backlog(days, load_log, target)
            for target, days in days_by_target.items()
        )
    )
    warehouse.log.append(
        backlogs.filter("pending_rows > 0").withColumnRenamed("new_mark", "load_date")
    )
    return backlogs


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark of every target in the load log, with its total and undated entry counts.

    Check this first when a table looks stale. Names are matched exactly and are case-sensitive.
    """
    entries_by_target = read_table(spark, data_dir, LOAD_LOG).groupBy(
        "table_name", "data_type"
    )
    return entries_by_target.agg(
        F.max("load_date").alias("last_load_date"),
        count("*").alias("entries"),
        count_if(col("load_date").isNull()).alias("empty_entries"),
    )


def advance_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the head-office, branch and company watermarks, and return each backlog with its old and new watermark.

    `undated_rows` counts the rows that no incremental load will ever pick up.
    """
    return advance_watermarks(
        get_staged_days(spark, data_dir),
        Warehouse.scratch(spark).adopt(data_dir, LOAD_LOG),
    )

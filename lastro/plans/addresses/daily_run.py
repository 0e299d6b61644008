"""Daily pipeline from raw API responses to address history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from lastro.functions.dates import date_literal, in_date_range
from lastro.operators.numbering import least
from lastro.plans.addresses.dimension import load_addresses
from lastro.plans.ingest.feeds import ingest_feeds
from lastro.runtime import run_concurrently
from lastro.schemas.feeds import HEAD_OFFICE_FEEDS, RESPONSES
from lastro.schemas.spec import TableSpec
from lastro.sinks.load_log import HEAD_OFFICE_LOAD, latest_day
from lastro.sources.replies import replies_of
from lastro.sources.tables import read_head_offices, read_table
from lastro.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Days whose responses may have staged rows that the address load has not processed yet.
PENDING_DAYS = TableSpec("held_head_office_days", {"day": "date"})


def get_last_complete_day(successful_responses: DataFrame) -> date | None:
    """Return the latest day on which all four head-office feeds responded."""
    feed_counts = successful_responses.groupBy(_fetch_date_column()).agg(
        count_distinct("entity_set").alias("feeds")
    )
    return latest_day(feed_counts.filter(col("feeds") == len(HEAD_OFFICE_FEEDS)))


def run_daily_load(
    responses: DataFrame,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Ingest the four head-office feeds for a day or a date range, then load the eligible addresses.

    Addresses are loaded only through the last day on which all four feeds responded, because a missing feed could
    contain that day's highest-precedence row; later rows stay in staging. A range is processed in one pass and gives
    the same versions as loading day by day. Every step is idempotent, so after a failure, rerun the same days.
    """
    responses = replies_of(responses, *HEAD_OFFICE_FEEDS).filter(
        in_date_range("fetched_at", first_day, last_day)
    )
    pending_table = warehouse.table(PENDING_DAYS)
    # Mark days as pending before staging and clear them only after loading, so that a failure cannot lose a day.
    pending_days = pending_table.replace(
        pending_table.read().union(responses.select(_fetch_date_column())).distinct()
    )
    last_complete_day = get_last_complete_day(
        ingest_feeds(responses, HEAD_OFFICE_FEEDS, warehouse).answered
    )
    if last_complete_day is None:
        logger.warning(
            "On none of these days did all four feeds answer, so their addresses wait in staging"
        )
        return
    watermark = warehouse.log.mark(HEAD_OFFICE_LOAD)
    start_day = watermark and min(watermark, least(pending_days, "day"))
    staged = read_head_offices(warehouse.spark, warehouse.root)
    load_addresses(
        staged.filter(in_date_range("data", start_day, last_complete_day)), warehouse
    )
    pending_table.replace(
        pending_days.filter(col("day") > date_literal(last_complete_day))
    )


def daily_head_office_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged head offices, run the daily pipeline over all responses and return the address dimension.

    Rows dated after the last day on which all four feeds responded are staged but not yet in the dimension.
    """
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.adopt(data_dir, *(feed.table for feed in HEAD_OFFICE_FEEDS)),
        lambda: load_addresses(read_head_offices(spark, data_dir), warehouse),
    )
    run_daily_load(read_table(spark, data_dir, RESPONSES), warehouse)
    return warehouse.addresses.read()


def _fetch_date_column() -> Column:
    return col("fetched_at").cast("date").alias("day")

"""Bronze layer: raw API responses, partitioned by feed and collection date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from lastro.functions.dates import date_literal, in_date_range
from lastro.schemas.feeds import RESPONSES
from lastro.schemas.rejects import REJECTED_REQUESTS
from lastro.sinks.table import Table
from lastro.sources.odata import (
    ODataSource,
    find_incomplete_responses,
    extract_institutions_within_cap,
)
from lastro.sources.replies import assess_replies
from lastro.sources.tables import exists_in_warehouse, read_table
from lastro.warehouse import Warehouse

BRONZE = replace(
    RESPONSES,
    types={**RESPONSES.types, "snapshot_date": "date"},
    partition_by=("entity_set", "snapshot_date"),
)


def read_responses(
    spark: SparkSession, data_dir: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Read the responses fetched in an optionally open-ended date range. Warehouse reads use partition pruning."""
    if not exists_in_warehouse(spark, data_dir, BRONZE):
        return read_table(spark, data_dir, RESPONSES).filter(
            in_date_range("fetched_at", start_date, end_date)
        )
    start = date_literal(start_date or date.min)
    end = date_literal(end_date or date.max)
    return RESPONSES.conform(
        read_table(spark, data_dir, BRONZE).filter(
            col("snapshot_date").between(start, end)
        )
    )


def append_new_responses(responses: DataFrame, table: Table) -> DataFrame:
    """Append the responses whose `response_id` is not yet in the table, and return them as stored."""
    if table.exists():
        responses = responses.join(
            table.read().select("response_id"), "response_id", "left_anti"
        )
    return table.append(responses)


def land_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new responses to bronze, then validate the stored copy and report which can be loaded."""
    dated_responses = responses.withColumn(
        "snapshot_date", col("fetched_at").cast("date")
    )
    landed = append_new_responses(dated_responses, warehouse.table(BRONZE))
    return assess_replies(landed).select(
        "response_id",
        # Empty partition values are read back as null. An entity set is never null, so restore the empty string.
        coalesce("entity_set", lit("")).alias("entity_set"),
        "snapshot_date",
        octet_length("body").cast("bigint").alias("body_bytes"),
        "verdict",
        "records",
    )


def collect_feeds(source: ODataSource, warehouse: Warehouse) -> DataFrame:
    """Run the daily collection: fetch the API's entity sets and land every response."""
    return land_responses(source.replies(warehouse.spark), warehouse)


def scan_feeds(source: ODataSource, warehouse: Warehouse) -> DataFrame:
    """Extract the institution from each source record, quarantining failed and truncated requests."""
    responses = source.replies(warehouse.spark)
    warehouse.set_aside(
        REJECTED_REQUESTS, find_incomplete_responses(responses), responses
    )
    return extract_institutions_within_cap(responses)


def land_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every response in bronze and return its size, record count and validation result.

    Storing raw responses allows any downstream step to be rerun without calling the API.
    """
    return land_responses(
        read_table(spark, data_dir, RESPONSES), Warehouse.scratch(spark)
    )


def odata_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored responses and return every record of the six entity sets with its tax root and name."""
    return scan_feeds(ODataSource(data_dir), Warehouse.scratch(spark))

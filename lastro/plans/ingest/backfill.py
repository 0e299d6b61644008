"""Backfill of the registry table from historical daily snapshots."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro.functions.columns import record_hash
from lastro.functions.dates import date_literal
from lastro.plans.ingest.bronze import append_new_responses
from lastro.plans.ingest.feeds import parse_replies, set_aside_unusable
from lastro.runtime import run_concurrently
from lastro.schemas.feeds import REGISTRY_BACKFILL, REGISTRY, RESPONSES
from lastro.schemas.spec import TableSpec
from lastro.sinks.load_log import LoadTarget, get_load_dates
from lastro.sources.replies import replies_of
from lastro.sources.tables import read_table
from lastro.warehouse import Warehouse

# Backfill range: from the API's first snapshot until daily collection began.
FIRST_SNAPSHOT = date(2017, 1, 1)
LAST_SNAPSHOT = date(2024, 5, 8)

SNAPSHOTS = replace(RESPONSES, name="registry_snapshots", partition_by=("as_of_date",))
BACKFILL_LOAD = LoadTarget(REGISTRY_BACKFILL.name, "snapshot")
BACKFILLED_RESPONSES = TableSpec("registry_backfill_replies", {"response_id": "bigint"})


def land_snapshots(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Land registry responses partitioned by `as_of_date`, and return the newly appended rows."""
    snapshots = replies_of(responses, REGISTRY).filter("as_of_date IS NOT NULL")
    return append_new_responses(snapshots, warehouse.table(SNAPSHOTS))


def backfill(
    snapshots: DataFrame, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Load the landed snapshots in a date range, deduplicating each record to its earliest snapshot.

    Only dates with an unprocessed response are read, so a date whose response failed or was truncated is retried
    when a new response lands. Ranges can be loaded in any order, because an earlier occurrence of a stored record
    overwrites it.
    """
    checkpoint_table = warehouse.table(BACKFILLED_RESPONSES)
    pending = snapshots.filter(
        col("as_of_date").between(date_literal(start_date), date_literal(end_date))
    )
    unprocessed = pending.select("response_id", "as_of_date")
    if checkpoint_table.exists():
        unprocessed = unprocessed.join(
            checkpoint_table.read(), "response_id", "left_anti"
        )
        # Collects at most one row per date. Filtering on literals enables partition pruning when scanning bodies.
        pending_dates = [
            day for (day,) in unprocessed.select("as_of_date").distinct().collect()
        ]
        pending = pending.filter(col("as_of_date").isin(pending_dates))

    target = warehouse.table(REGISTRY_BACKFILL)
    records, rejected = parse_replies(pending, REGISTRY, first_by="as_of_date")
    existing = target.read().select(
        "record_hash", col("first_snapshot").alias("known_since")
    )
    updates = (
        records.withColumns(
            {
                "record_hash": record_hash(REGISTRY.business_columns),
                "first_snapshot": col("as_of_date"),
            }
        )
        .join(existing, "record_hash", "left")
        .filter("known_since IS NULL OR first_snapshot < known_since")
    )
    _, valid_responses = run_concurrently(
        warehouse.spark,
        partial(target.upsert, updates),
        partial(set_aside_unusable, pending, rejected, warehouse),
    )
    loaded_dates = valid_responses.select(col("as_of_date").alias("load_date"))
    warehouse.log.record_days(
        BACKFILL_LOAD,
        loaded_dates.subtract(get_load_dates(warehouse.log.read(), BACKFILL_LOAD)),
    )
    checkpoint_table.append(unprocessed)


def backfill_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry table from snapshots that predate daily collection, with each record's first snapshot date.

    One row per distinct record, so years of near-identical snapshots need little more storage than one.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = land_snapshots(read_table(spark, data_dir, RESPONSES), warehouse)
    backfill(snapshots, warehouse, FIRST_SNAPSHOT, LAST_SNAPSHOT)
    return warehouse.table(REGISTRY_BACKFILL).read().drop("record_hash")

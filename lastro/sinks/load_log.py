"""The load log, which tracks load progress. A target's watermark is its latest logged date."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lastro.functions.dates import date_literal
from lastro.operators.numbering import get_max_value
from lastro.schemas.star import (
    ADDRESS_HISTORY,
    COMPANY_HISTORY,
    CONGLOMERATES,
    FACTS,
    LOAD_LOG,
)
from lastro.sinks.table import Table

logger = logging.getLogger(__name__)


class LoadTarget(NamedTuple):
    """A target table and load type. Each pair has its own watermark."""

    table_name: str
    data_type: str


HEAD_OFFICE_LOAD = LoadTarget(ADDRESS_HISTORY.table.name, "sede")
BRANCH_LOAD = LoadTarget(ADDRESS_HISTORY.table.name, "agencia")
COMPANY_LOAD = LoadTarget(COMPANY_HISTORY.table.name, "cadastro")
# Snapshot merges use a separate watermark because they do not reflect how much staging data has been loaded.
SNAPSHOT_MERGE = LoadTarget(COMPANY_HISTORY.table.name, "snapshot")
CONGLOMERATE_LOAD = LoadTarget(CONGLOMERATES.name, "trimestral")
FACT_LOAD = LoadTarget(FACTS.name, "trimestral")


def latest_day(df: DataFrame, column: str = "day") -> date | None:
    """Return the latest date in a column, or None if there is none."""
    return get_max_value(df, column)


def get_load_dates(log_df: DataFrame, target: LoadTarget) -> DataFrame:
    """Return the non-null `load_date` values logged for the target."""
    matches_target = (col("table_name") == target.table_name) & (
        col("data_type") == target.data_type
    )
    return log_df.filter(matches_target & col("load_date").isNotNull()).select(
        "load_date"
    )


def get_watermark(log_df: DataFrame, target: LoadTarget) -> date | None:
    """Return the target's watermark, or None if it has never been loaded."""
    return latest_day(get_load_dates(log_df, target), "load_date")


def build_log_entry(
    spark: SparkSession, target: LoadTarget, load_date: date
) -> DataFrame:
    """Build a log row recording that the target is loaded through `load_date`."""
    return (
        spark.range(1, numPartitions=1)
        .select(date_literal(load_date), *map(lit, target))
        .toDF(*LOAD_LOG.columns)
    )


class LoadLog(Table):
    """The load log table. Jobs write to it last, so a logged date always indicates a completed load."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, LOAD_LOG)

    def mark(self, target: LoadTarget, not_after: date | None = None) -> date | None:
        """Return the target's watermark, optionally considering only dates on or before `not_after`."""
        if not self.exists():
            return None
        log_df = self.read()
        return get_watermark(
            (
                log_df
                if not_after is None
                else log_df.filter(col("load_date") <= date_literal(not_after))
            ),
            target,
        )

    def record(self, target: LoadTarget, load_date: date | None) -> None:
        """Log that the target is loaded through `load_date`. No-op for an empty load (None) or a replay."""
        if (
            load_date is not None
            and self.mark(target, not_after=load_date) != load_date
        ):
            self.append(build_log_entry(self.spark, target, load_date))
            logger.info("%s (%s) is loaded through %s", *target, load_date)

    def record_days(self, target: LoadTarget, load_dates_df: DataFrame) -> None:
        """Append one log entry for each `load_date`."""
        self.append(
            load_dates_df.withColumns(
                {column: lit(value) for column, value in target._asdict().items()}
            )
        )

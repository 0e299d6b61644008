"""Streaming jobs over whole files: quarterly reports and toll deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count
from pyspark.sql.streaming import StreamingQuery

from lastro.functions.amounts import total
from lastro.functions.dates import parse_period
from lastro.plans.statements.loading import load_reports
from lastro.plans.tolls.consolidation import consolidate_deliveries
from lastro.plans.tolls.deliveries import group_files_by_delivery, missing_files
from lastro.runtime import materialize
from lastro.schemas.spec import TableSpec, string_columns
from lastro.schemas.statements import (
    LINE_ITEMS,
    NET_INCOME,
    REPORT_KEY,
    STATEMENT_FILES,
    TOTAL_TYPE,
)
from lastro.schemas.tolls import (
    DELIVERY_FILES,
    PAYMENT_SPANS,
    PLAZA_HEADERS,
    TOLL_FILES,
    VEHICLE_HEADERS,
)
from lastro.sources.tables import stream_table
from lastro.streaming.runner import start_stream
from lastro.warehouse import Warehouse

TOTAL_COLUMN_TYPES = {
    "row_count": "bigint",
    "intermediation_revenue": TOTAL_TYPE,
    "net_income": TOTAL_TYPE,
}
# Pre-aggregated per report, so period totals can be recomputed without rescanning the stored lines.
REPORT_TOTALS = TableSpec(
    "report_totals",
    {**string_columns(REPORT_KEY), "period": "date", **TOTAL_COLUMN_TYPES},
    key=REPORT_KEY,
)
PERIOD_TOTALS = TableSpec(
    "period_totals", {"period": "date", "files": "bigint", **TOTAL_COLUMN_TYPES}
)

PASSAGES = TableSpec(
    "toll_passages",
    {
        "delivery_id": "bigint",
        "line_no": "int",
        **string_columns((*VEHICLE_HEADERS, *PLAZA_HEADERS, *PAYMENT_SPANS)),
    },
)
COMPLETED_DELIVERIES = TableSpec("toll_delivered", {"delivery_id": "bigint"})
PENDING_FILES = TableSpec(
    "toll_waiting_files", {"delivery_id": "bigint", **string_columns(DELIVERY_FILES)}
)


def start_statement_reports(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load reports as they arrive and update the period totals. Older downloads of a report are ignored."""
    report_totals_table = warehouse.table(REPORT_TOTALS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A replayed batch must reload its files, as the query may have stopped before their totals were written.
        loaded_df = load_reports(batch_df, warehouse, reload=True)
        report_totals_table.upsert(
            loaded_df.groupBy(*REPORT_KEY, parse_period("data").alias("period")).agg(
                count("line_no").alias("row_count"),
                total(LINE_ITEMS["a"]).alias("intermediation_revenue"),
                total(NET_INCOME).alias("net_income"),
            )
        )
        by_period = report_totals_table.read().filter("row_count > 0").groupBy("period")
        warehouse.table(PERIOD_TOTALS).replace(
            by_period.agg(
                count("*").alias("files"),
                *(F.sum(column).alias(column) for column in TOTAL_COLUMN_TYPES),
            )
        )

    return start_stream(files, warehouse, "statement_reports", process_batch, every)


def start_toll_deliveries(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each delivery's passages exactly once, as soon as all three of its files have arrived.

    Files are buffered in a table, with no timeout, until their delivery is complete. Write order matters:
    each step of a batch is committed before the step that would cause a replay to skip it.
    """
    passages_table, completed_table, pending_table = (
        warehouse.table(spec)
        for spec in (PASSAGES, COMPLETED_DELIVERIES, PENDING_FILES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unprocessed_df = group_files_by_delivery(batch_df, pending_table.read()).join(
            completed_table.read(), "delivery_id", "left_anti"
        )
        deliveries_df = materialize(
            unprocessed_df.withColumn("complete", array_size(missing_files()) == 0)
        )
        complete_df = deliveries_df.filter("complete").drop("complete")
        passages_table.append_once(consolidate_deliveries(complete_df), batch_id)
        completed_table.append_once(complete_df, batch_id)
        pending_table.replace(deliveries_df.filter("NOT complete"))

    expected_files_df = files.filter(col("file_name").isin(*DELIVERY_FILES.values()))
    return start_stream(
        expected_files_df, warehouse, "toll_deliveries", process_batch, every
    )


def get_pending_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the incomplete deliveries, with the names of the files they lack in `missing_files`."""
    return (
        warehouse.table(PENDING_FILES)
        .read()
        .select("delivery_id", missing_files().alias("missing_files"))
    )


def stream_statement_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads and return file and line counts, intermediation revenue and net income per period."""
    warehouse = Warehouse.scratch(spark)
    start_statement_reports(
        stream_table(spark, data_dir, STATEMENT_FILES), warehouse
    ).awaitTermination()
    return warehouse.table(PERIOD_TOTALS).read()


def stream_toll_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the toll files and return the passages of every delivery that has all three files.

    Incomplete deliveries produce no rows; `get_pending_deliveries` lists them.
    """
    warehouse = Warehouse.scratch(spark)
    start_toll_deliveries(
        stream_table(spark, data_dir, TOLL_FILES), warehouse
    ).awaitTermination()
    return warehouse.table(PASSAGES).read()

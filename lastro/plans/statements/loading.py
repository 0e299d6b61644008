"""Statement file ingestion. Restated reports are downloaded again, and the latest download takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    struct,
    when,
    zip_with,
)

from lastro.functions.columns import eval_each_once, record
from lastro.functions.tax_ids import tax_root
from lastro.operators.combine import broadcast_if_small, union_all
from lastro.runtime import pack_files_by_size
from lastro.schemas.spec import TableSpec
from lastro.schemas.statements import (
    MEASURES,
    NET_INCOME,
    REPORT_KEY,
    REPORTS,
    STATEMENT_FILES,
    STATEMENTS,
)
from lastro.sources.reports import (
    EXPORT_COLUMNS,
    EXPORT_NAME,
    REPORT_GLOB,
    export_rows,
    is_report,
    read_statement_files,
    parse_report_rows,
)
from lastro.sources.tables import read_table
from lastro.warehouse import Warehouse

DOWNLOAD_ORDER = ("downloaded_at", "file_id")

EXPORTS = TableSpec(
    "statement_exports",
    {
        "file_id": "bigint",
        "row_no": "int",
        **dict(list(STATEMENTS.types.items())[:EXPORT_COLUMNS]),
    },
)


def load_reports(
    files: DataFrame, warehouse: Warehouse, reload: bool = False
) -> DataFrame:
    """Upsert the lines of each report's latest download in a single commit, replacing those of older downloads.

    Downloads that are already stored are skipped unless `reload` is set. Returns the lines written, plus one
    metadata row per download with a null `line_no`.
    """
    table = warehouse.table(REPORTS)
    reports = files.filter(is_report())
    latest = reports.groupBy(*REPORT_KEY).agg(
        F.max(record(DOWNLOAD_ORDER)).alias("download")
    )
    if table.exists():
        stored_downloads = (
            table.read()
            .filter("line_no IS NULL")
            .select(*REPORT_KEY, record(DOWNLOAD_ORDER).alias("stored"))
        )
        should_load = (
            col("download") >= col("stored")
            if reload
            else col("download") > col("stored")
        )
        latest = latest.join(stored_downloads, list(REPORT_KEY), "left").filter(
            col("stored").isNull() | should_load
        )
    files_to_load = reports.join(
        broadcast_if_small(latest.select("download.file_id")), "file_id", "left_semi"
    )
    return table.upsert(
        union_all([parse_report_rows(files_to_load), files_to_load.drop("content")])
    )


def read_stored_reports(warehouse: Warehouse) -> DataFrame:
    """Read the currently stored statement lines, each with its source file."""
    return (
        warehouse.table(REPORTS)
        .read()
        .filter("line_no IS NOT NULL")
        .drop("downloaded_at")
    )


def load_report_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the quarterly reports found under a folder, and return all stored lines."""
    with pack_files_by_size(warehouse.spark):
        load_reports(
            read_statement_files(warehouse.spark, folder, REPORT_GLOB), warehouse
        )
    return read_stored_reports(warehouse)


def load_exports(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the data rows of each export that has not been loaded yet, and return all stored rows."""
    table = warehouse.table(EXPORTS)
    exports = files.filter(col("file_name") == EXPORT_NAME)
    if table.exists():
        exports = exports.join(
            broadcast_if_small(table.read().select("file_id").distinct()),
            "file_id",
            "left_anti",
        )
    table.append(export_rows(exports))
    return table.read()


def load_export_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load the exports (files with a header) found under a folder, and return all stored rows."""
    with pack_files_by_size(warehouse.spark):
        return load_exports(
            read_statement_files(warehouse.spark, folder, EXPORT_NAME), warehouse
        )


def find_restatements(files: DataFrame) -> DataFrame:
    """Find the institutions `added`, `dropped` or `restated` between each report's first and latest download."""
    reports = files.filter(is_report())
    download = record(DOWNLOAD_ORDER)
    first_and_latest = reports.groupBy(*REPORT_KEY).agg(
        F.min(download).alias("old"), F.max(download).alias("new")
    )
    files_to_compare = first_and_latest.filter("old != new").selectExpr(
        "stack(2, old.file_id, false, new.file_id, true) AS (file_id, is_new)"
    )
    line_struct = struct(
        "line_no",
        array(*MEASURES).alias("amounts"),
        col(NET_INCOME).alias("net_income"),
    )
    lines = parse_report_rows(
        reports.join(broadcast_if_small(files_to_compare), "file_id")
    ).select(
        *REPORT_KEY,
        "is_new",
        eval_each_once(tax_root("codigo").alias("root"), line_struct.alias("line")),
    )

    line = col("line")
    paired = (
        lines.filter("root IS NOT NULL")
        .groupBy(*REPORT_KEY, "root")
        .agg(
            F.min(when(~col("is_new"), line)).alias("old"),
            F.min(when(col("is_new"), line)).alias("new"),
        )
    )
    differences = zip_with(
        "old.amounts", "new.amounts", lambda old, new: ~old.eqNullSafe(new)
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .otherwise("restated")
    )
    return paired.filter(~col("old.amounts").eqNullSafe(col("new.amounts"))).select(
        *REPORT_KEY,
        "root",
        change_type.alias("change"),
        array_size(array_remove(differences, False)).alias("changed_measures"),
        col("old.net_income").alias("old_net_income"),
        col("new.net_income").alias("new_net_income"),
    )


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between the first and latest download of each quarterly report.

    Figures reported from an earlier download may need to be corrected. Only amounts are compared.
    """
    return find_restatements(read_table(spark, data_dir, STATEMENT_FILES))

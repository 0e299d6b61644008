"""Consolidate toll archives into one row per passage. A delivery's three files are matched by row position only."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from lastro.functions.lines import split_lines
from lastro.plans.tolls.deliveries import LAYOUTS
from lastro.plans.tolls.extracts import write_csv
from lastro.runtime import materialize, pack_files_by_size, run_concurrently
from lastro.schemas.rejects import REJECTED_ARCHIVES
from lastro.schemas.tolls import DELIVERY_FILES
from lastro.sources.archives import (
    LINES_PER_CHUNK,
    unpack_archives,
    unpack_aligned_chunks,
)
from lastro.sources.files import read_files
from lastro.sources.text_tables import (
    explode_numbered_lines,
    zip_file_rows,
    zip_file_rows_with_counts,
)
from lastro.warehouse import Warehouse


def consolidate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one nine-column passage per delivery and line, with the vehicle type uppercased and the rest unchanged."""
    return _uppercase_vehicle_type(zip_file_rows(deliveries, LAYOUTS))


def read_archive_lines(folder: str, warehouse: Warehouse) -> DataFrame:
    """Read all lines from a folder's archives, numbered within each member file, for searching or parsing."""
    return _renumber_lines_per_file(
        explode_numbered_lines(
            _unpack_folder(folder, warehouse, unpack_archives), split_lines("content")
        )
    )


def parse_archives(
    archives: DataFrame, lines_per_row: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return one row per archive and line, with the fields of all three files and a presence flag for each file.

    Each archive holds a complete delivery, so no shuffle is needed. An unreadable archive yields a row with a
    `reason` and no parsed fields.
    """
    file_specs = {
        kind: (DELIVERY_FILES[kind], layout.header_lines)
        for kind, layout in LAYOUTS.items()
    }
    parsed = zip_file_rows_with_counts(
        unpack_aligned_chunks(archives, file_specs, lines_per_row), LAYOUTS
    )
    return _renumber_lines_per_file(
        parsed.withColumns({kind: col("line_no") <= col(kind) for kind in LAYOUTS})
    )


def consolidate_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Write the three extracts and the consolidated passages of a folder's archives as CSV tables.

    Each file is parsed once. Each run fully overwrites the tables, so reruns are idempotent.
    """
    lines = _unpack_folder(folder, warehouse, parse_archives)
    outputs = {"toll_consolidated": _uppercase_vehicle_type(lines.drop(*LAYOUTS))}
    for kind, layout in LAYOUTS.items():
        outputs[f"toll_archive_{kind}"] = lines.filter(kind).select(
            "archive_id", "line_no", *layout.columns
        )
    consolidated, *_ = run_concurrently(
        warehouse.spark,
        *(partial(write_csv, df, warehouse, name) for name, df in outputs.items()),
    )
    return consolidated


def _unpack_folder(
    folder: str, warehouse: Warehouse, unpack: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Unpack each archive under a folder once, and quarantine the unreadable ones."""
    with pack_files_by_size(warehouse.spark):
        archives = read_files(warehouse.spark, folder).selectExpr(
            "file_id AS archive_id", "folder", "file_name", "content"
        )
        unpacked = materialize(unpack(archives))
    warehouse.table(REJECTED_ARCHIVES).replace(unpacked.filter("reason IS NOT NULL"))
    return unpacked.filter("reason IS NULL").drop("folder", "file_name", "reason")


def _renumber_lines_per_file(lines: DataFrame) -> DataFrame:
    """Convert chunk-relative line numbers to file-relative line numbers."""
    return lines.withColumn("line_no", col("line_no") + col("lines_before")).drop(
        "lines_before"
    )


def _uppercase_vehicle_type(passages: DataFrame) -> DataFrame:
    return passages.withColumn("vehicle_type", upper("vehicle_type"))

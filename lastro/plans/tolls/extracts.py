"""Extract typed records of a single file type from unpacked toll deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from lastro.plans.tolls.deliveries import LAYOUTS, parse_typed_columns
from lastro.runtime import pack_files_by_size
from lastro.schemas.spec import TableSpec
from lastro.schemas.tolls import DELIVERY_FILES
from lastro.sources.files import decode_utf8, read_files
from lastro.sources.text_tables import Layout, zip_file_rows
from lastro.warehouse import Warehouse


def read_delivery_files(spark: SparkSession, folder: str, file_type: str) -> DataFrame:
    """Read all files of the given type from a folder with one subfolder per delivery.

    Numeric subfolder names are used as the `delivery_id`; other names are hashed to produce one.
    """
    delivery_id = coalesce(col("folder").try_cast("bigint"), xxhash64("folder"))
    files_df = read_files(spark, folder, DELIVERY_FILES[file_type])
    return files_df.select(
        delivery_id.alias("delivery_id"), decode_utf8("content").alias(file_type)
    )


def write_csv(rows: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite the named table as CSV files with headers, and return the rows read back from those files."""
    return warehouse.table(TableSpec.like(name, rows, file_format="csv")).replace(rows)


def extract_folder(
    folder: str, warehouse: Warehouse, file_type: str, layout: Layout | None = None
) -> DataFrame:
    """Extract the `vehicles`, `plazas` or `payments` of all deliveries in a folder to the CSV table `toll_<file_type>`.

    Writes one row per data line. Pass a `layout` to override the default fields or positions.
    """
    with pack_files_by_size(warehouse.spark):
        raw_df = zip_file_rows(
            read_delivery_files(warehouse.spark, folder, file_type),
            {file_type: layout or LAYOUTS[file_type]},
        )
        return write_csv(parse_typed_columns(raw_df), warehouse, f"toll_{file_type}")

"""Group toll files into one row per delivery, and define the layouts of its three files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from lastro.functions.dates import parse_time
from lastro.functions.text import digits_to_int, digits_to_long
from lastro.operators.combine import union_all
from lastro.schemas.tolls import (
    DELIVERY_FILES,
    PAYMENT_SPANS,
    PLAZA_HEADERS,
    VEHICLE_HEADERS,
)
from lastro.sources.text_tables import Delimited, FixedWidth, Layout

LAYOUTS: dict[str, Layout] = {
    "vehicles": Delimited(VEHICLE_HEADERS, ","),
    "plazas": Delimited(PLAZA_HEADERS, "\t", quoted=False),
    "payments": FixedWidth(PAYMENT_SPANS),
}

PARSERS = {
    "rowid": digits_to_long,
    "passage_time": parse_time,
    "vehicle_number": digits_to_long,
    "axles": digits_to_int,
    "plaza_id": digits_to_int,
}


def group_files_by_delivery(
    files: DataFrame, *existing_deliveries: DataFrame
) -> DataFrame:
    """Pivot files into one row per `delivery_id`, with a content column per file that is null if the file is missing.

    Takes rows with `file_name` and `content`, plus any previously grouped deliveries. A delivery should have one
    file of each name. For duplicates, the lexicographically greatest content is kept, so it never exceeds three files.
    """
    content_columns = (
        when(col("file_name") == name, col("content")).alias(kind)
        for kind, name in DELIVERY_FILES.items()
    )
    combined = union_all(
        [files.select("delivery_id", *content_columns), *existing_deliveries]
    )
    return combined.groupBy("delivery_id").agg(
        *(F.max(kind).alias(kind) for kind in DELIVERY_FILES)
    )


def missing_files() -> Column:
    """Return an array of the file names missing from a delivery."""
    return array_compact(
        array(
            *(when(col(kind).isNull(), name) for kind, name in DELIVERY_FILES.items())
        )
    )


def parse_typed_columns(df: DataFrame) -> DataFrame:
    """Parse the numeric and timestamp columns present. Malformed values become null, and no rows are dropped."""
    return df.withColumns(
        {
            column: parse(column)
            for column, parse in PARSERS.items()
            if column in df.columns
        }
    )

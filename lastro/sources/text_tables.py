"""Parse whole text files, either delimited with a header or fixed-width, into numbered rows.

Spark's built-in text readers do not guarantee row order and apply one header to all files. This module numbers
lines and zips them across files while each file is still a single value, which avoids a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    ltrim,
    posexplode,
    posexplode_outer,
)

from lastro.functions.lines import filled_lines, fixed_field, split_fields
from lastro.functions.text import non_empty

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Delimited:
    """Layout of a delimited file whose header gives the field positions. `columns` maps output columns to header names."""

    columns: Mapping[str, str]
    separator: str
    quoted: bool = True
    header_lines: ClassVar[int] = 1

    def fields(self, line: Column) -> Column:
        return split_fields(line, self.separator, self.quoted)

    def places(self, first_line: Column) -> list[Column]:
        header = self.fields(ltrim(first_line, lit(BYTE_ORDER_MARK)))
        return [
            array_position(header, name).cast("int") - 1
            for name in self.columns.values()
        ]


@dataclass(frozen=True)
class FixedWidth:
    """Layout of a headerless fixed-width file. `columns` maps output columns to their first and last character positions."""

    columns: Mapping[str, tuple[int, int]]
    header_lines: ClassVar[int] = 0

    def fields(self, line: Column) -> Column:
        return array(*(fixed_field(line, *span) for span in self.columns.values()))

    def places(self, first_line: Column) -> list[Column]:
        return [lit(index) for index in range(len(self.columns))]


Layout = Delimited | FixedWidth


def explode_numbered_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Explode `lines` into a 1-based `line_no` and `line`, keeping every column of `files` except `content`."""
    passthrough_columns = [column for column in files.columns if column != "content"]
    exploded_df = files.select(
        *passthrough_columns, posexplode(lines).alias("line_no", "line")
    )
    return exploded_df.withColumn("line_no", col("line_no") + 1)


def zip_file_rows(files: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse the file contents in the columns named by `layouts` and zip their data rows by position.

    Returns the other columns of `files`, `line_no` up to the length of the longest file, and the layouts' columns.
    Blank lines are skipped. Missing files, rows and fields, as well as empty fields, become nulls.
    """
    return (
        zip_file_rows_with_counts(files, layouts)
        .filter("line_no IS NOT NULL")
        .drop(*layouts)
    )


def zip_file_rows_with_counts(
    files: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Like `zip_file_rows`, but keep each file column, replacing its content with its data row count.

    If none of the files has data rows, one row is still returned, with a null `line_no`.
    """
    lines_df = files.withColumns({file: filled_lines(file) for file in layouts})
    field_indexes = {
        column: index
        for file, layout in layouts.items()
        for column, index in zip(
            layout.columns, layout.places(get(file, 0)), strict=True
        )
    }
    data_lines = {
        file: F.slice(file, layout.header_lines + 1, array_size(file))
        for file, layout in layouts.items()
    }
    zipped_lines = arrays_zip(
        *(coalesce(file, array()).alias(file) for file in layouts)
    )
    row_counts = {file: array_size(file) for file in layouts}
    zipped_df = lines_df.withColumns(field_indexes | data_lines).withColumns(
        {"_paired": zipped_lines, **row_counts}
    )
    exploded_df = zipped_df.select(
        *files.columns,
        *field_indexes,
        posexplode_outer("_paired").alias("line_no", "_lines"),
    )
    fields_df = exploded_df.withColumns(
        {
            f"_{file}": layout.fields(col("_lines")[file])
            for file, layout in layouts.items()
        }
    )
    value_columns = (
        non_empty(get(f"_{file}", column)).alias(column)
        for file, layout in layouts.items()
        for column in layout.columns
    )
    return fields_df.select(
        *files.columns, (col("line_no") + 1).alias("line_no"), *value_columns
    )

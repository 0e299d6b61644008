"""Parse income statements from their two published formats: quarterly reports and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, trim

from lastro.functions.amounts import (
    BRAZILIAN_FORMAT,
    PLAIN_FORMAT,
    NumberFormat,
    parse_amount,
)
from lastro.functions.lines import (
    before_line,
    split_on_newlines,
    filled_lines,
    split_fields,
)
from lastro.functions.text import is_filled, non_empty
from lastro.schemas.statements import DESCRIPTOR_COLUMNS, MEASURES
from lastro.sources.files import decode_utf8, read_files
from lastro.sources.text_tables import explode_numbered_lines

# Quarterly report layout: preamble lines, semicolon-delimited rows, then a legend starting with `REPORT_FOOTER`.
REPORT_GLOB = "dados_*.csv"
REPORT_PREAMBLE_LINES = 3
REPORT_FOOTER = "TCB - Tipo de Consolidado Bancário"

# Export layout: a header, a comma-delimited data block of `EXPORT_ROWS` by `EXPORT_COLUMNS`, then a legend.
EXPORT_NAME = "receita_lucro.csv"
EXPORT_ROWS = 1388
EXPORT_COLUMNS = 40


def read_statement_files(
    spark: SparkSession, input_dir: str, name_glob: str
) -> DataFrame:
    """Read the matching files under `input_dir` using the `statement_files` table schema."""
    files_df = read_files(spark, input_dir, name_glob)
    return files_df.withColumn("content", decode_utf8("content")).withColumnRenamed(
        "arrived_at", "downloaded_at"
    )


def is_report() -> Column:
    """Return a predicate that is true when `file_name` matches the quarterly report pattern."""
    prefix, suffix = REPORT_GLOB.split("*")
    return col("file_name").startswith(prefix) & col("file_name").endswith(suffix)


def parse_report_rows(
    files: DataFrame, number_format: NumberFormat = BRAZILIAN_FORMAT
) -> DataFrame:
    """Parse each report's data lines into typed rows. `line_no` is the line number in the original file."""
    lines_df = explode_numbered_lines(
        files, split_on_newlines(before_line("content", REPORT_FOOTER))
    )
    data_lines_df = lines_df.filter(
        (col("line_no") > REPORT_PREAMBLE_LINES) & is_filled("line")
    )
    return _parse_typed_columns(
        data_lines_df, split_fields(trim("line"), ";"), MEASURES, number_format
    )


def export_rows(
    files: DataFrame, num_rows: int = EXPORT_ROWS, num_columns: int = EXPORT_COLUMNS
) -> DataFrame:
    """Parse each export's data block, selected by position. `row_no` starts at the line after the header."""
    lines_df = explode_numbered_lines(
        files, F.slice(filled_lines("content"), 2, num_rows)
    ).withColumnRenamed("line_no", "row_no")
    return _parse_typed_columns(
        lines_df,
        split_fields("line", ","),
        MEASURES[: num_columns - len(DESCRIPTOR_COLUMNS)],
        PLAIN_FORMAT,
    )


def _parse_typed_columns(
    lines_df: DataFrame,
    fields: Column,
    measures: Sequence[str],
    number_format: NumberFormat,
) -> DataFrame:
    descriptor_fields = F.slice("_fields", 1, len(DESCRIPTOR_COLUMNS))
    measure_fields = F.slice("_fields", len(DESCRIPTOR_COLUMNS) + 1, len(measures))
    parsed_df = lines_df.withColumn("_fields", fields).withColumns(
        {
            "_texts": transform(descriptor_fields, non_empty),
            "_amounts": transform(
                measure_fields, lambda text: parse_amount(text, number_format)
            ),
        }
    )
    return parsed_df.selectExpr(
        *(column for column in lines_df.columns if column != "line"),
        *(
            f"get(_texts, {index}) AS {column}"
            for index, column in enumerate(DESCRIPTOR_COLUMNS)
        ),
        *(
            f"get(_amounts, {index}) AS {column}"
            for index, column in enumerate(measures)
        ),
    )

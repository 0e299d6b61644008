"""Validate the append-only statement table, deduplicate it by institution and period, and build extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    struct,
)

from lastro.functions.amounts import sum_columns
from lastro.functions.columns import eval_once, record
from lastro.functions.dates import parse_period
from lastro.functions.tax_ids import ROOT_DIGITS, head_office_tax_id, tax_root
from lastro.operators.combine import apply_bloom_filter
from lastro.operators.dedup import max_row_per_key
from lastro.operators.numbering import add_row_numbers
from lastro.operators.quality import ValidationResult, validate_rows
from lastro.runtime import run_concurrently, materialize_as_parquet
from lastro.schemas.rejects import REJECTED_STATEMENTS
from lastro.schemas.spec import TableSpec, string_columns
from lastro.schemas.statements import (
    AMOUNT_TYPE,
    MEASURES,
    NET_INCOME,
    REPORTS,
    REVENUE_COLUMNS,
    STATEMENTS,
)
from lastro.sources.tables import (
    exists_in_folder,
    exists_in_warehouse,
    read_statements,
    read_table,
)
from lastro.warehouse import Warehouse

CLEAN_STATEMENTS = TableSpec(
    "statements",
    {"root": "string", "period": "date"}
    | STATEMENTS.types_without("codigo", "data")
    | {"source_rows": "bigint", "conflicting": "boolean"},
    key=("period",),
    partition_by=("period",),
)

# Columns that describe the institution in a statement: name, control type and conglomerate.
IDENTITY_COLUMNS = ("instituicao", "tc", "conglomerado")

SORTED_EXPORT = TableSpec(
    "statement_export_csv",
    {
        "position": "bigint",
        "cnpj": "string",
        "period": "date",
        **string_columns(IDENTITY_COLUMNS),
        "net_income": AMOUNT_TYPE,
    },
    file_format="csv",
)


def with_root_and_period(statements: DataFrame) -> DataFrame:
    """Add the zero-padded `root` and parsed `period` columns. Malformed values become null."""
    return statements.withColumns(
        {"root": tax_root("codigo"), "period": parse_period("data")}
    )


def validate_statements(statements: DataFrame) -> ValidationResult:
    """Add `root` and `period`, then split the rows into accepted (both non-null) and rejected."""
    return validate_rows(
        with_root_and_period(statements),
        {
            "no tax root": col("root").isNotNull(),
            "no valid period": col("period").isNotNull(),
        },
    )


def read_current_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read statements, with loaded reports overriding statement table rows that have the same root and period."""
    if not (
        exists_in_warehouse(spark, folder, REPORTS)
        and exists_in_folder(spark, folder, STATEMENTS)
    ):
        return read_statements(spark, folder)
    report_rows = with_root_and_period(
        read_table(spark, folder, REPORTS).filter("line_no IS NOT NULL")
    )
    base_rows = validate_statements(read_table(spark, folder, STATEMENTS)).accepted
    retained = base_rows.join(
        report_rows.select("root", "period").distinct(), ["root", "period"], "left_anti"
    )
    return STATEMENTS.conform(retained).union(STATEMENTS.conform(report_rows))


def deduplicate_statements(
    statements: DataFrame, *aggregates: Column, through: str = MEASURES[-1]
) -> DataFrame:
    """Return one statement per root and period, with columns up to `through` and any aggregates of its source rows.

    No column indicates which duplicate is newer, so the maximum row is kept as a deterministic tie-break.
    """
    columns = STATEMENTS.columns[: STATEMENTS.columns.index(through) + 1]
    deduplicated = max_row_per_key(
        validate_statements(statements).accepted,
        ["root", "period"],
        columns,
        *aggregates,
    )
    return deduplicated.drop("codigo", "data")


def select_deduplicated_values(statements: DataFrame, *values: Column) -> DataFrame:
    """Select `root`, `period` and a few named values from each statement that `deduplicate_statements` keeps.

    When all rows for a root and period agree on the values, it does not matter which row is kept. Only the values
    are therefore shuffled, and full rows are read and compared only for keys with conflicting values.
    """
    key = ["root", "period"]
    accepted = validate_statements(statements).accepted
    values_struct = eval_once(struct(*values))
    has_conflict = (F.min("_values") != F.max("_values")).alias("_disputed")
    aggregated = materialize_as_parquet(
        accepted.withColumn("_values", values_struct)
        .groupBy(*key)
        .agg(F.max("_values").alias("_values"), has_conflict),
        "values",
    )
    candidates = apply_bloom_filter(accepted, aggregated.filter("_disputed"), key)
    # Bloom filter false positives let some non-conflicting keys through, each with all of its rows.
    resolved = deduplicate_statements(
        candidates.withColumn("_values", values_struct), has_conflict
    ).filter("_disputed")
    return (
        aggregated.filter("NOT _disputed")
        .select(*key, "_values.*")
        .unionByName(resolved.select(*key, *values))
    )


def revenue() -> Column:
    """Sum a statement's income from intermediation, services, fees and other operations, treating nulls as 0."""
    return sum_columns(REVENUE_COLUMNS)


def load_clean_statements(statements: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store one statement per institution and period, overwriting the periods present in the input."""
    cleaned = deduplicate_statements(
        statements.withColumn("figures", eval_once(record(MEASURES))),
        count("*").alias("source_rows"),
        (F.min("figures") != F.max("figures")).alias("conflicting"),
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CLEAN_STATEMENTS).reload(
            cleaned, with_root_and_period(statements)
        ),
        lambda: warehouse.set_aside(
            REJECTED_STATEMENTS, validate_statements(statements).rejected, statements
        ),
    )
    return stored


def export_sorted_statements(statements: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Number the statements with a valid period and write them as CSV files, globally sorted in file name order."""
    with_valid_period = with_root_and_period(statements).filter("period IS NOT NULL")
    rows = with_valid_period.select(
        "root", "period", *IDENTITY_COLUMNS, col(NET_INCOME).alias("net_income")
    )
    sort_order = [
        desc_nulls_last("root"),
        *(asc_nulls_last(column) for column in rows.columns[1:]),
    ]
    numbered = add_row_numbers(rows, sort_order, "position").withColumn(
        "cnpj", head_office_tax_id("root")
    )
    warehouse.table(SORTED_EXPORT).replace(numbered)
    return SORTED_EXPORT.conform(numbered)


def clean_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one statement per institution and period, with padded codes and parsed dates; quarantine invalid rows.

    `source_rows` counts the input rows for each statement, and `conflicting` flags whether their amounts differ.
    """
    return load_clean_statements(
        read_statements(spark, data_dir), Warehouse.scratch(spark)
    )


def sorted_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all statements with a valid period, globally sorted by tax ID descending.

    `position` numbers the rows across all files so that consumers can detect missing ones.
    """
    return export_sorted_statements(
        read_statements(spark, data_dir), Warehouse.scratch(spark)
    )


def institution_lookup(
    spark: SparkSession, data_dir: str, tax_id: str = "99000417000111"
) -> DataFrame:
    """Return the names, control types and conglomerates reported for a head-office tax ID, with their period ranges.

    The result is empty if the ID has invalid check digits or has never reported.
    """
    root = tax_id[:ROOT_DIGITS]
    # A code contains the root's significant digits regardless of padding, and this predicate is pushed down.
    candidates = read_statements(spark, data_dir).filter(
        col("codigo").contains(root.lstrip("0"))
    )
    matches = validate_statements(candidates).accepted.filter(col("root") == root)
    ranges = matches.groupBy("root", *IDENTITY_COLUMNS).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count_distinct("period").alias("periods"),
    )
    return ranges.select(
        head_office_tax_id("root").alias("cnpj"), *ranges.columns[1:]
    ).filter(col("cnpj") == tax_id)

"""Staging maintenance: head-office feed integration, compaction and branch surrogate keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lastro.functions.addresses import normalize_postal_code
from lastro.functions.dates import date_literal, parse_day
from lastro.functions.text import is_filled
from lastro.operators.cleaning import normalize_text
from lastro.operators.numbering import get_max_id, add_row_numbers
from lastro.operators.quality import ValidationResult, validate_rows
from lastro.schemas.feeds import BRANCHES, HEAD_OFFICE_COLUMNS
from lastro.schemas.spec import TableSpec, string_columns
from lastro.schemas.star import LOAD_LOG
from lastro.sinks.load_log import BRANCH_LOAD, get_watermark
from lastro.sources.tables import read_head_offices, read_table
from lastro.warehouse import Warehouse

HEAD_OFFICES = TableSpec(
    "head_offices",
    {
        "source": "string",
        "day": "date",
        **string_columns(HEAD_OFFICE_COLUMNS),
        "copies": "bigint",
    },
    key=("day",),
    partition_by=("day",),
)

# Branch staging schema plus the columns added by compaction, which are null for rows appended afterwards.
COMPACTED_BRANCHES = replace(
    BRANCHES.table,
    types={
        **BRANCHES.table.types,
        "first_seen": "date",
        "last_seen": "date",
        "copies": "bigint",
    },
)

BRANCH_KEY = ["cnpj", "sequencial_cnpj"]
BRANCH_IDS = TableSpec(
    "branch_ids",
    {
        "id": "bigint",
        **string_columns(BRANCH_KEY),
        "first_seen": "date",
        "load_no": "int",
    },
)


def screen_branches(branches: DataFrame) -> ValidationResult:
    """Add a parsed `day` column and validate that each branch row has a complete key and a valid date."""
    return validate_rows(
        branches.withColumn("day", parse_day("data")),
        {
            "no tax root": is_filled("cnpj"),
            "no branch code": is_filled("sequencial_cnpj"),
            "no valid date": col("day").isNotNull(),
        },
    )


def load_head_offices(head_offices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Normalise the four feeds, deduplicate within each day and upsert. Reloading a day overwrites its rows."""
    staged = head_offices.withColumns(
        {"day": col("data").cast("date"), "cep": normalize_postal_code("cep")}
    )
    cleaned = normalize_text(staged, HEAD_OFFICE_COLUMNS)
    deduplicated = cleaned.groupBy("source", "day", *HEAD_OFFICE_COLUMNS).agg(
        count("*").alias("copies")
    )
    return warehouse.table(HEAD_OFFICES).upsert(deduplicated)


def compact_branches(warehouse: Warehouse) -> DataFrame:
    """Overwrite branch staging with one row per distinct record, dated by its earliest valid date.

    The result is still a valid staging table, and repeated compaction preserves the accumulated counts.
    """
    table = warehouse.table(COMPACTED_BRANCHES)
    dated_branches = table.read().withColumn("day", parse_day("data"))
    compacted = dated_branches.groupBy(*BRANCHES.business_columns).agg(
        F.min("day").alias("first_seen"),
        F.max(coalesce("last_seen", "day")).alias("last_seen"),
        F.sum(coalesce("copies", lit(1))).alias("copies"),
    )
    return table.replace(compacted.withColumn("data", col("first_seen").cast("string")))


def assign_branch_ids(
    dated_branches: DataFrame, warehouse: Warehouse, load_no: int
) -> DataFrame:
    """Assign sequential surrogate keys to new branches in order of first appearance, and return the new rows."""
    table = warehouse.table(BRANCH_IDS)
    branches = dated_branches.groupBy(*BRANCH_KEY).agg(F.min("day").alias("first_seen"))
    max_id = 0
    if table.exists():
        branches = branches.join(table.read(), BRANCH_KEY, "left_anti")
        max_id = get_max_id(table.read())
    branches_with_ids = add_row_numbers(
        branches, ["first_seen", *BRANCH_KEY], "id", after=max_id
    )
    return table.append(branches_with_ids.withColumn("load_no", lit(load_no)))


def integrate_head_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four head-office feeds into one schema, normalised and deduplicated within each day.

    Downstream steps then need no feed-specific logic. `copies` counts the staged rows merged into each row.
    """
    return load_head_offices(
        read_head_offices(spark, data_dir), Warehouse.scratch(spark)
    )


def compact_branch_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact branch staging and return each distinct record with its first and last seen dates and row count.

    This is the largest table. It consists mostly of re-collected duplicates, and every ingest has to scan it.
    """
    return compact_branches(
        Warehouse.scratch(spark).adopt(data_dir, BRANCHES.table)
    ).drop("data")


def branch_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to all branches in two loads: one up to the branch watermark and one after it.

    Keys are gapless and ordered by first seen date, tax root and branch code, so rebuilds are deterministic.
    """
    warehouse = Warehouse.scratch(spark)
    branches = screen_branches(read_table(spark, data_dir, BRANCHES.table)).accepted
    watermark = get_watermark(read_table(spark, data_dir, LOAD_LOG), BRANCH_LOAD)
    if watermark is not None:
        assign_branch_ids(
            branches.filter(col("day") <= date_literal(watermark)), warehouse, load_no=1
        )
        branches = branches.filter(col("day") > date_literal(watermark))
    assign_branch_ids(branches, warehouse, load_no=2)
    return warehouse.table(BRANCH_IDS).read()

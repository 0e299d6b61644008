"""Normalised, deduplicated and sampled views of the registry, and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    substring_index,
    when,
    xxhash64,
)

from lastro.functions.columns import record, record_hash
from lastro.functions.dates import parse_day
from lastro.functions.tax_ids import tax_root
from lastro.functions.text import is_filled
from lastro.operators.cleaning import normalize_text
from lastro.operators.dedup import max_row_per_key
from lastro.operators.quality import ValidationResult, validate_rows
from lastro.schemas.feeds import REGISTRY
from lastro.sources.database import is_jdbc_url
from lastro.sources.tables import read_registry, read_table

ENTITY_CODE = "codigo_cadastro_bacen"

# The registry columns that describe a company, as opposed to its location and internal codes.
COMPANY_COLUMNS = (
    "cnpj",
    "cnpj_raiz",
    "nome_tipo_entidade",
    "descricao_natureza_juridica",
    "descricao_situacao",
    "empresa_publica",
    "codigo_sisbacen",
    "nome_entidade",
    "nome_fantasia",
)


def with_root_and_day(registry: DataFrame) -> DataFrame:
    """Add the padded `root` and parsed `day` columns. Each is null if its source value is malformed."""
    return registry.withColumns(
        {"root": tax_root("cnpj_raiz"), "day": parse_day("data")}
    )


def validate_registry(registry: DataFrame) -> ValidationResult:
    """Add `root` and `day` to registry rows, rejecting those where either is null."""
    return validate_rows(
        with_root_and_day(registry),
        {
            "no tax root": col("root").isNotNull(),
            "no valid date": col("day").isNotNull(),
        },
    )


def get_dated_entities(registry: DataFrame) -> DataFrame:
    """Return rows with an entity code and a valid `day`. Foreign entities have a code but no tax root."""
    return registry.withColumn("day", parse_day("data")).filter(
        is_filled(ENTITY_CODE) & col("day").isNotNull()
    )


def build_change_feed(registry: DataFrame) -> DataFrame:
    """Label each entity's daily record `new`, `changed` or `unchanged`, with its hash and changed columns."""
    attributes = [
        column for column in REGISTRY.business_columns if column != ENTITY_CODE
    ]
    daily_df = max_row_per_key(
        get_dated_entities(registry), [ENTITY_CODE, "day"], attributes
    )
    previous_record = lag(record(attributes)).over(
        Window.partitionBy(ENTITY_CODE).orderBy("day")
    )
    changed_columns_sql = ", ".join(
        f"if({column} <=> previous.{column}, NULL, '{column}')" for column in attributes
    )
    change_type = (
        when(col("previous").isNull(), "new")
        .when(col("previous") == record(attributes), "unchanged")
        .otherwise("changed")
    )
    labelled_df = daily_df.withColumn("previous", previous_record).withColumn(
        "change", change_type
    )
    return labelled_df.select(
        ENTITY_CODE,
        "day",
        "change",
        when(
            col("change") == "changed", expr(f"concat_ws(',', {changed_columns_sql})")
        ).alias("changed_columns"),
        record_hash(attributes).alias("record_hash"),
    )


def normalize_registry_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, upper-case and strip accents from every registry column, converting blanks to null.

    All rows and columns are preserved. Values can then be joined and grouped regardless of their original formatting.
    """
    return normalize_text(read_registry(spark, data_dir))


def registry_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed that labels each entity's daily record as new, changed or unchanged.

    Most records are unchanged, so consumers can skip them and use `changed_columns` to see what differs in the rest.
    """
    return build_change_feed(read_registry(spark, data_dir))


def registry_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate company records and return each with the latest date on which it was seen.

    Raw values are compared. An old `last_seen` means that the registry has since removed or changed the record.
    """
    companies_df = read_registry(spark, data_dir).filter("cnpj_raiz IS NOT NULL")
    return companies_df.groupBy(*COMPANY_COLUMNS).agg(
        F.max(parse_day("data")).alias("last_seen")
    )


def earliest_registry_rows(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the earliest `count` company records. Each task keeps a local top N, and only the final rows are numbered."""
    companies_df = read_registry(spark, data_dir).select(
        parse_day("data").alias("day"), *COMPANY_COLUMNS
    )
    earliest_df = (
        companies_df.filter("day IS NOT NULL AND cnpj_raiz IS NOT NULL")
        .orderBy(companies_df.columns)
        .limit(count)
    )
    return earliest_df.select(
        row_number().over(Window.orderBy(companies_df.columns)).alias("position"), "*"
    )


def registry_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of staged registry rows, drawn without replacement during the scan.

    Rows are selected by a hash of the seed, the file path relative to the table and the row index, so the same files
    give the same sample on any cluster. Spark's built-in `sample` changes whenever the files are split differently.
    JDBC rows have no file position, so they are hashed by their values and their index among duplicates.
    """
    df = read_table(spark, data_dir, REGISTRY.table)
    if is_jdbc_url(data_dir):
        row_key = [record_hash(df.columns), "copy"]
        df = (
            df.groupBy(*df.columns)
            .count()
            .withColumn("copy", explode(sequence(lit(1), "count")))
        )
    else:
        row_key = [
            substring_index("_metadata.file_path", f"/{REGISTRY.name}", -1),
            "_metadata.row_index",
        ]
    normalized_hash = xxhash64(lit(seed), *row_key) / 2.0**64 + 0.5
    return df.filter(normalized_hash < fraction).select(REGISTRY.table.columns)

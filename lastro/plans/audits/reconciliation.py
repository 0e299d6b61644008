"""Cross-source reconciliation of the registry, statements and head-office feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, trim, trunc, when, year

from lastro.functions.columns import eval_once
from lastro.functions.tax_ids import tax_root
from lastro.functions.text import is_filled, normalize, trimmed
from lastro.operators.combine import salted_join
from lastro.operators.dedup import max_row_per_key
from lastro.operators.similarity import find_nearest_matches
from lastro.operators.temporal import as_of
from lastro.plans.audits.tax_ids import get_registered_roots
from lastro.plans.companies.registry import validate_registry
from lastro.plans.statements.cleaning import IDENTITY_COLUMNS, validate_statements
from lastro.runtime import materialize, run_concurrently
from lastro.schemas.rejects import REJECTED_REGISTRY, REJECTED_STATEMENTS
from lastro.schemas.spec import TableSpec, string_columns
from lastro.sources.tables import read_head_offices, read_registry, read_statements
from lastro.warehouse import Warehouse

RECONCILIATION = TableSpec(
    "reconciliation",
    {
        "root": "string",
        "year": "int",
        "month": "int",
        **string_columns(("nome_entidade", *IDENTITY_COLUMNS, "presence")),
    },
    partition_by=("presence",),
)

# Names within this edit distance are treated as spelling variants of the same name.
MAX_NAME_EDITS = 4


def reconcile(registry: DataFrame, statements: DataFrame) -> DataFrame:
    """Return one row per tax root and month in either source, with `presence` based on which sides supply a name.

    Both sides are deduplicated on the join key before the full outer join, which prevents skew from hot keys.
    """
    join_keys = ["root", "period"]
    valid_registry_df = validate_registry(registry).accepted.withColumn(
        "period", trunc("day", "month")
    )
    valid_statements_df = validate_statements(statements).accepted
    joined_df = max_row_per_key(
        valid_registry_df, join_keys, ["day", "nome_entidade"]
    ).join(
        max_row_per_key(valid_statements_df, join_keys, IDENTITY_COLUMNS),
        join_keys,
        "full",
    )
    presence = (
        when(is_filled("nome_entidade") & is_filled("instituicao"), "both")
        .when(is_filled("nome_entidade") & col("instituicao").isNull(), "registry_only")
        .when(
            is_filled("instituicao") & col("nome_entidade").isNull(), "statement_only"
        )
        .otherwise("unclassified")
    )
    labelled_df = joined_df.withColumns(
        {"year": year("period"), "month": month("period"), "presence": presence}
    )
    return RECONCILIATION.conform(labelled_df)


def write_reconciliation(
    registry: DataFrame, statements: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the reconciliation partitioned by `presence`, and quarantine rows that fail validation."""
    stored_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RECONCILIATION).replace(
            reconcile(registry, statements)
        ),
        lambda: warehouse.set_aside(
            REJECTED_REGISTRY, validate_registry(registry).rejected, registry
        ),
        lambda: warehouse.set_aside(
            REJECTED_STATEMENTS, validate_statements(statements).rejected, statements
        ),
    )
    return stored_df


def reconcile_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each institution-month as present in the registry, the statements or both.

    This shows how much of each source can be joined in the star schema. Rows with a blank name are `unclassified`.
    """
    registry = read_registry(spark, data_dir)
    statements = read_statements(spark, data_dir)
    return write_reconciliation(registry, statements, Warehouse.scratch(spark))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single summary row of institution-month counts by `presence`."""
    presence = col("presence")
    return reconcile(
        read_registry(spark, data_dir), read_statements(spark, data_dir)
    ).agg(
        count_if(presence == "statement_only").alias("statement_only"),
        count_if(presence == "registry_only").alias("registry_only"),
        count_if(presence == "both").alias("in_both"),
        count_if(presence == "unclassified").alias("unclassified"),
        count("*").alias("total"),
    )


def head_office_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a head-office feed's city differs from the registry's city as of that date.

    A conflict means that one source is stale or wrong. Cities are compared by their official codes.
    """
    feeds_df = read_head_offices(spark, data_dir).select(
        tax_root("cnpj").alias("root"),
        col("data").cast("date").alias("day"),
        trimmed("municipio_ibge").alias("feed_city"),
    )
    valid_registry_df = validate_registry(
        read_registry(spark, data_dir)
    ).accepted.filter(is_filled("codigo_municipio_sede"))
    registry_cities_df = valid_registry_df.groupBy(
        "root", col("day").alias("registry_day")
    ).agg(F.max(trim("codigo_municipio_sede")).alias("registry_city"))
    feed_cities_df = materialize(feeds_df.dropna().distinct())
    as_of_df = as_of(
        feed_cities_df.select("root", "day").distinct(),
        "root",
        "day",
        {"registry": registry_cities_df},
        "registry_day",
    )
    joined_df = salted_join(
        feed_cities_df, as_of_df.select("root", "day", "registry.*"), ["root", "day"]
    )
    return joined_df.filter("feed_city != registry_city")


def match_unregistered_statements(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Fuzzy-match statement names with a malformed or unregistered code to the closest registry name within `max_edits`.

    Matches are suggestions for manual review. `distance` is the edit distance between the two names.
    """
    registry = read_registry(spark, data_dir)
    statement_names_df = _select_roots_and_names(
        read_statements(spark, data_dir), "codigo", "instituicao"
    )
    unmatched_df = salted_join(
        materialize(statement_names_df),
        get_registered_roots(registry),
        ["root"],
        "left_anti",
    )
    candidates_df = _select_roots_and_names(
        registry, "cnpj_raiz", "nome_entidade"
    ).filter("root IS NOT NULL")
    matches_df = find_nearest_matches(
        unmatched_df,
        candidates_df.selectExpr("name AS candidate", "root AS label"),
        max_edits,
    )
    return matches_df.selectExpr(
        "name AS statement_name",
        "label AS root",
        "candidate AS registry_name",
        "distance",
    )


def _select_roots_and_names(
    df: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    distinct_df = (
        df.filter(is_filled(name_column)).select(code_column, name_column).distinct()
    )
    normalized_df = distinct_df.select(
        tax_root(code_column).alias("root"),
        eval_once(normalize(name_column)).alias("name"),
    )
    return normalized_df.filter("name IS NOT NULL")

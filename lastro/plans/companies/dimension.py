"""The SCD Type 2 company dimension, which tracks each institution's attributes at daily grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when

from lastro.functions.dates import date_literal, date_string_on_or_after
from lastro.functions.tax_ids import head_office_tax_id
from lastro.functions.text import normalize
from lastro.operators.history import END, build_versions, label_actions
from lastro.plans.companies.registry import validate_registry
from lastro.runtime import run_concurrently
from lastro.schemas.feeds import REGISTRY, RESPONSES
from lastro.schemas.rejects import REJECTED_RECORDS, REJECTED_REGISTRY
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import COMPANY_HISTORY, LOAD_LOG
from lastro.sinks.load_log import COMPANY_LOAD, SNAPSHOT_MERGE, LoadTarget, latest_day
from lastro.sources.replies import feed_records
from lastro.sources.tables import read_registry, read_table
from lastro.warehouse import Warehouse

# Maps each dimension attribute to the registry column it is normalised from.
TEXT_ATTRIBUTES = {
    "entity_type": "nome_tipo_entidade",
    "legal_status": "descricao_situacao",
    "registration_name": "nome_entidade",
    "company_name": "nome_fantasia",
    "company_type": "descricao_natureza_juridica",
}

STATE_OWNED = "EMPRESA PUBLICA"
PRIVATE = "EMPRESA PRIVADA"

# For the same company and day, a refetched snapshot takes precedence over the staged row.
STAGED, REFETCHED = 0, 1


def build_company_observations(
    registry: DataFrame, precedence: int = STAGED
) -> DataFrame:
    """Convert valid registry rows to observations. Tax IDs are computed from the root, as declared ones are often wrong."""
    valid_df = validate_registry(registry).accepted
    return valid_df.select(
        head_office_tax_id("root").alias("cnpj"),
        "day",
        lit(precedence).alias("precedence"),
        when(trim("empresa_publica") == "1", STATE_OWNED)
        .otherwise(PRIVATE)
        .alias("control_type"),
        *(
            normalize(column).alias(attribute)
            for attribute, column in TEXT_ATTRIBUTES.items()
        ),
    )


def build_company_history(registry: DataFrame) -> DataFrame:
    """Build company versions from registry rows without assigning surrogate keys or writing to the warehouse."""
    return build_versions(build_company_observations(registry), COMPANY_HISTORY)


def load_companies(registry: DataFrame, warehouse: Warehouse) -> None:
    """Merge staged registry rows into the dimension, then log their latest date as the watermark."""
    _merge_records(registry, warehouse, STAGED, REJECTED_REGISTRY, COMPANY_LOAD)


def load_new_companies(registry: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally load staged rows dated on or after the watermark, or all rows if there is no watermark."""
    load_companies(
        registry.filter(
            date_string_on_or_after("data", warehouse.log.mark(COMPANY_LOAD))
        ),
        warehouse,
    )


def merge_snapshots(responses: DataFrame, warehouse: Warehouse) -> None:
    """Merge registry API responses for any snapshot date into the dimension. Unchanged companies are not rewritten."""
    _merge_records(
        feed_records(responses, REGISTRY),
        warehouse,
        REFETCHED,
        REJECTED_RECORDS,
        SNAPSHOT_MERGE,
    )


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the company history.

    One row per version. Text is normalised first, so changes in case or accents do not create a new version.
    """
    warehouse = Warehouse.scratch(spark)
    load_companies(read_registry(spark, data_dir), warehouse)
    return warehouse.companies.read()


def company_dimension_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension up to the logged watermark, run the incremental load and label each version's action.

    `action` is `inserted`, `closed` or `kept`. Apart from surrogate keys, the versions match those of a full load.
    """
    registry = read_registry(spark, data_dir)
    warehouse = Warehouse.scratch(spark).adopt(data_dir, LOAD_LOG)
    watermark_filter = col("day") <= date_literal(warehouse.log.mark(COMPANY_LOAD))
    warehouse.companies.merge(
        build_company_observations(registry).filter(watermark_filter)
    )
    before_df = warehouse.companies.read()
    load_new_companies(registry, warehouse)
    return label_actions(before_df, warehouse.companies.read(), [END], revised="closed")


def company_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving snapshots into the company history and label each version's action.

    `action` is `inserted`, `updated` or `kept`. A late-arriving snapshot can also remove an existing version.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.companies.merge(
        build_company_observations(read_registry(spark, data_dir))
    )
    before_df = warehouse.companies.read()
    merge_snapshots(read_table(spark, data_dir, RESPONSES), warehouse)
    return label_actions(
        before_df,
        warehouse.companies.read(),
        [END, *COMPANY_HISTORY.attributes],
        revised="updated",
    )


def _merge_records(
    records: DataFrame,
    warehouse: Warehouse,
    precedence: int,
    reject_spec: TableSpec,
    target: LoadTarget,
) -> None:
    batch, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.companies.merge(
            build_company_observations(records, precedence)
        ),
        lambda: warehouse.set_aside(
            reject_spec, validate_registry(records).rejected, records
        ),
    )
    warehouse.log.record(target, latest_day(batch))

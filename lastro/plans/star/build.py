"""Build, validate and publish the star schema (write-audit-publish).

Each build is written to its own warehouse under `builds/`. Publishing updates a pointer to the build in one write,
so readers switch atomically between complete builds and never see a mix, or a build that failed validation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lastro.operators.combine import tagged_union, union_all
from lastro.operators.quality import (
    compute_id_metrics,
    compute_interval_metrics,
    raise_on_violations,
)
from lastro.plans.addresses.dimension import load_addresses
from lastro.plans.companies.dimension import load_companies
from lastro.plans.star.conglomerates import load_conglomerates
from lastro.plans.star.fact import key_metrics, load_facts
from lastro.plans.star.profiles import load_company_groups
from lastro.plans.statements.cleaning import read_current_statements
from lastro.runtime import materialize, run_concurrently
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import (
    ADDRESS_HISTORY,
    COMPANY_GROUPS,
    COMPANY_HISTORY,
    FACTS,
    STAR_TABLES,
)
from lastro.sinks.load_log import (
    COMPANY_LOAD,
    CONGLOMERATE_LOAD,
    FACT_LOAD,
    HEAD_OFFICE_LOAD,
    LoadTarget,
)
from lastro.sources.database import Database
from lastro.sources.tables import (
    read_head_offices,
    read_registry,
    read_statements,
    read_table,
)
from lastro.warehouse import Warehouse

PUBLISHED_BUILD = TableSpec("published_build", {"build": "string"})


def get_dimension_loaders(
    data_dir: str, warehouse: Warehouse
) -> dict[LoadTarget, Callable[[], None]]:
    """Return a loader for each of the three dimensions, reading from `data_dir`. The loaders are independent."""
    spark = warehouse.spark
    return {
        HEAD_OFFICE_LOAD: partial(
            load_addresses, read_head_offices(spark, data_dir), warehouse
        ),
        COMPANY_LOAD: partial(
            load_companies, read_registry(spark, data_dir), warehouse
        ),
        CONGLOMERATE_LOAD: partial(
            load_conglomerates, read_statements(spark, data_dir), warehouse
        ),
    }


def load_star(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Update the dimensions and then the fact table in place, and return the fact rows written."""
    run_concurrently(
        warehouse.spark, *get_dimension_loaders(data_dir, warehouse).values()
    )
    return load_facts(read_current_statements(warehouse.spark, data_dir), warehouse)


def refresh_company_groups(data_dir: str, warehouse: Warehouse) -> None:
    """Refresh the table of company groups and their lead companies, stored alongside the star schema."""
    spark = warehouse.spark
    load_company_groups(
        read_current_statements(spark, data_dir),
        read_registry(spark, data_dir),
        warehouse,
    )


def compute_star_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute primary key, validity interval and foreign key metrics for the stored star schema, by `table_name`."""
    tables = {spec.name: warehouse.table(spec).read() for spec in STAR_TABLES}
    metrics = {name: [compute_id_metrics(df)] for name, df in tables.items()}
    for history in (ADDRESS_HISTORY, COMPANY_HISTORY):
        metrics[history.table.name].append(
            compute_interval_metrics(tables[history.table.name], history.key)
        )
    metrics[FACTS.name].append(key_metrics(tables[FACTS.name], warehouse))
    return tagged_union(
        {name: union_all(metric_dfs) for name, metric_dfs in metrics.items()},
        "table_name",
    )


def build_star(data_dir: str, warehouse: Warehouse, build_name: str) -> DataFrame:
    """Build the star schema under `build_name`, publish it if it passes validation, and return its metrics.

    Rerunning an interrupted build with the same name resumes with the tables not yet in its load log.
    """
    build_warehouse = _get_warehouse_for_build(warehouse, build_name)
    pending_loaders = [
        loader
        for target, loader in get_dimension_loaders(data_dir, build_warehouse).items()
        if build_warehouse.log.mark(target) is None
    ]
    if not build_warehouse.table(COMPANY_GROUPS).exists():
        pending_loaders.append(
            partial(refresh_company_groups, data_dir, build_warehouse)
        )
    run_concurrently(build_warehouse.spark, *pending_loaders)
    if build_warehouse.log.mark(FACT_LOAD) is None:
        load_facts(
            read_current_statements(build_warehouse.spark, data_dir), build_warehouse
        )
    metrics = materialize(compute_star_metrics(build_warehouse))
    raise_on_violations(metrics, f"Build {build_name}")
    warehouse.table(PUBLISHED_BUILD).replace(
        build_warehouse.spark.range(1, numPartitions=1).select(
            lit(build_name).alias("build")
        )
    )
    return metrics


def get_current_star(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse of the latest published build, or `warehouse` itself if none has been published."""
    pointer = warehouse.table(PUBLISHED_BUILD)
    return (
        _get_warehouse_for_build(warehouse, pointer.read().first().build)
        if pointer.exists()
        else warehouse
    )


def copy_star_to_database(warehouse: Warehouse, database: Database) -> None:
    """Overwrite the four star schema tables in a relational database, for tools that read from there.

    Runs in one transaction. Facts are deleted first and inserted last, so foreign key constraints hold throughout.
    """
    with database.transaction(warehouse.spark) as transaction:
        for spec in reversed(STAR_TABLES):
            transaction.delete(spec.name)
        for spec in STAR_TABLES:
            transaction.insert(
                read_table(warehouse.spark, warehouse.root, spec), spec.name
            )


def revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's revenue and profit, with keys to the address, company and group valid on its date.

    A statement that predates a dimension's history gets a null foreign key, so the lookups preserve the row count.
    """
    return load_star(data_dir, Warehouse.scratch(spark))


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the full star schema, and return its key and interval metrics.

    One row per table and metric. Metrics prefixed with `repeated_`, `broken_` or `orphan_` must be 0.
    """
    return build_star(data_dir, Warehouse.scratch(spark), "full")


def _get_warehouse_for_build(warehouse: Warehouse, build_name: str) -> Warehouse:
    return Warehouse(warehouse.spark, f"{warehouse.root}/builds/{build_name}")

"""The conglomerate dimension: the names and conglomerates under which each institution has reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, upper, when

from lastro.functions.tax_ids import head_office_tax_id
from lastro.functions.text import is_filled, trimmed
from lastro.operators.combine import salted_join
from lastro.operators.dedup import max_row_per_key, find_new_rows
from lastro.operators.numbering import get_max_id, add_row_numbers
from lastro.plans.companies.registry import with_root_and_day
from lastro.plans.statements.cleaning import (
    deduplicate_statements,
    revenue,
    with_root_and_period,
)
from lastro.runtime import materialize
from lastro.schemas.star import CONGLOMERATES
from lastro.sinks.load_log import CONGLOMERATE_LOAD, latest_day
from lastro.sources.tables import read_registry, read_statements
from lastro.warehouse import Warehouse

MEMBERSHIP_COLUMNS = ["institution_cnpj", "institution_name", "name"]


def get_memberships(statements: DataFrame) -> DataFrame:
    """Return the distinct combinations of tax ID, institution name and conglomerate name across all periods."""
    return _to_membership_columns(_get_membership_observations(statements))


def load_conglomerates(statements: DataFrame, warehouse: Warehouse) -> None:
    """Append new memberships to the dimension, continuing its ID sequence, then log the latest period."""
    table = warehouse.table(CONGLOMERATES)
    observations = materialize(_get_membership_observations(statements))
    new_rows = _to_membership_columns(observations)
    last_id = 0
    if table.exists():
        new_rows = find_new_rows(new_rows, table.read(), MEMBERSHIP_COLUMNS)
        last_id = get_max_id(table.read())
    table.append(
        add_row_numbers(new_rows, MEMBERSHIP_COLUMNS, "id", after=last_id).withColumn(
            "conglomerate_cnpj", lit(None)
        )
    )
    warehouse.log.record(CONGLOMERATE_LOAD, latest_day(observations, "period"))


def infer_conglomerate_leaders(statements: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer the lead company of each `conglomerate` (the trimmed, uppercased conglomerate name).

    No source identifies the leader. Members in the conglomerate's latest period are ranked by presence in the
    registry, then by highest revenue, then by lowest tax ID root.
    """
    registered = max_row_per_key(
        with_root_and_day(registry), ["root"], ["day", "nome_entidade"]
    ).select(
        "root",
        col("nome_entidade").alias("leader_registered_name"),
        lit(True).alias("registered"),
    )
    members = deduplicate_statements(statements).select(
        upper(trimmed("conglomerado")).alias("conglomerate"),
        col("period").alias("leader_as_of"),
        revenue().alias("leader_revenue"),
        (-col("root").cast("int")).alias("seniority"),
        "root",
    )
    leaders = max_row_per_key(
        members.filter("conglomerate IS NOT NULL").join(registered, "root", "left"),
        ["conglomerate"],
        [
            "leader_as_of",
            "registered",
            "leader_revenue",
            "seniority",
            "root",
            "leader_registered_name",
        ],
    )
    tax_id = head_office_tax_id("root").alias("conglomerate_cnpj")
    return leaders.select(
        "conglomerate",
        tax_id,
        "leader_registered_name",
        "leader_as_of",
        "leader_revenue",
    )


def conglomerate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conglomerate membership dimension into a scratch warehouse and return it.

    An institution has one row per combination of name and conglomerate. `conglomerate_cnpj` is null because no
    source provides it.
    """
    warehouse = Warehouse.scratch(spark)
    load_conglomerates(read_statements(spark, data_dir), warehouse)
    return warehouse.table(CONGLOMERATES).read()


def conglomerate_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each membership with its conglomerate's tax ID (that of the leader) and a leader flag.

    A conglomerate that never appears in a statement with a valid period has no tax ID and no leader.
    """
    statements = read_statements(spark, data_dir)
    members = materialize(
        get_memberships(statements).withColumn("conglomerate", upper(trim("name")))
    )
    joined = salted_join(
        members,
        infer_conglomerate_leaders(statements, read_registry(spark, data_dir)),
        ["conglomerate"],
        "left",
    )
    is_leader = col("institution_cnpj").eqNullSafe(col("conglomerate_cnpj"))
    return joined.drop("conglomerate").withColumn("is_conglomerate_leader", is_leader)


def _get_membership_observations(statements: DataFrame) -> DataFrame:
    """Return each membership's latest period. Statements with no conglomerate collapse into one null-root row."""
    columns = {
        "root": "root",
        "instituicao": "institution_name",
        "conglomerado": "name",
    }
    grouping_columns = (
        when(is_filled("conglomerado"), col(column)).alias(name)
        for column, name in columns.items()
    )
    return (
        with_root_and_period(statements)
        .groupBy(*grouping_columns)
        .agg(F.max("period").alias("period"))
    )


def _to_membership_columns(observations: DataFrame) -> DataFrame:
    members = observations.filter("root IS NOT NULL")
    return members.withColumn("institution_cnpj", head_office_tax_id("root")).select(
        MEMBERSHIP_COLUMNS
    )

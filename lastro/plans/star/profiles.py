"""Company profiles: one current record per company, built from the registry, head-office feeds and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from lastro.functions.tax_ids import head_office_tax_id
from lastro.functions.text import trimmed
from lastro.operators.combine import salted_join
from lastro.operators.dedup import max_row_per_key
from lastro.operators.history import END, START_DATE_COLUMN, get_current_versions
from lastro.plans.addresses.dimension import build_head_office_history
from lastro.plans.companies.dimension import build_company_history
from lastro.plans.companies.timelines import (
    get_companies_by_root,
    get_head_offices_by_root,
)
from lastro.plans.star.conglomerates import infer_conglomerate_leaders
from lastro.plans.statements.cleaning import deduplicate_statements
from lastro.runtime import materialize
from lastro.schemas.star import COMPANY_GROUPS, COMPANY_HISTORY
from lastro.sources.tables import read_head_offices, read_registry, read_statements
from lastro.warehouse import Warehouse

IS_LEADER_EXPR = "cnpj <=> conglomerate_cnpj AS is_conglomerate_leader"


def get_latest_reporting_status(
    statements: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the latest period, consolidation type, conglomerate and conglomerate tax ID for each `root`."""
    deduplicated = deduplicate_statements(statements, through="tcb")
    latest = max_row_per_key(
        deduplicated, ["root"], ["period", "tcb", "conglomerado"]
    ).select(
        "root",
        col("period").alias("last_period"),
        trimmed("tcb").alias("consolidation_type"),
        upper(trimmed("conglomerado")).alias("conglomerate"),
    )
    leaders = infer_conglomerate_leaders(statements, registry).select(
        "conglomerate", "conglomerate_cnpj"
    )
    return salted_join(materialize(latest), leaders, ["conglomerate"], "left")


def load_company_groups(
    statements: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store each reporting company's latest status and leader flag. The table joins to the star schema on `cnpj`."""
    status = get_latest_reporting_status(statements, registry).withColumn(
        "cnpj", head_office_tax_id("root")
    )
    return warehouse.table(COMPANY_GROUPS).replace(
        status.selectExpr("*", IS_LEADER_EXPR)
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered company's current attributes, location, reporting status and leader flag."""
    registry = read_registry(spark, data_dir)
    addresses = get_current_versions(
        build_head_office_history(read_head_offices(spark, data_dir))
    )
    profiles = (
        get_companies_by_root(
            get_current_versions(build_company_history(registry)),
            "cnpj",
            *COMPANY_HISTORY.attributes,
        )
        .join(
            get_head_offices_by_root(addresses, "city", "state").drop(
                START_DATE_COLUMN, END
            ),
            "root",
            "left",
        )
        .join(
            get_latest_reporting_status(read_statements(spark, data_dir), registry),
            "root",
            "left",
        )
    )
    return profiles.drop("root", START_DATE_COLUMN, END).selectExpr("*", IS_LEADER_EXPR)

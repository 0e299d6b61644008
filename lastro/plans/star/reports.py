"""Revenue and profit aggregated by dimension. Amounts may be cumulative, so every report groups by period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if

from lastro.functions.amounts import safe_divide, sum_columns, total
from lastro.operators.temporal import as_of_join
from lastro.plans.addresses.dimension import build_head_office_history
from lastro.plans.companies.dimension import build_company_history
from lastro.plans.companies.timelines import (
    get_companies_by_root,
    get_head_offices_by_root,
)
from lastro.plans.star.build import load_star
from lastro.plans.star.fact import build_unlinked_facts
from lastro.schemas.star import (
    ADDRESS_HISTORY,
    COMPANY_HISTORY,
    FACT_LINES,
    FACTS,
    FOREIGN_KEYS,
)
from lastro.sources.tables import (
    read_head_offices,
    read_registry,
    read_statements,
    read_table,
)
from lastro.warehouse import Warehouse

REVENUE_MEASURES = [measure for measure in FACT_LINES if measure != "net_income"]
FEE_MEASURES = ["service_provision_revenue", "bank_fee_revenue"]

# Reports can group by the dimension attributes of each foreign key and by the fact table's conglomerate name.
LINKED_ATTRIBUTES = {
    "address_id": ADDRESS_HISTORY.attributes,
    "company_id": COMPANY_HISTORY.attributes,
}
REPORT_ATTRIBUTES = (
    *ADDRESS_HISTORY.attributes,
    *COMPANY_HISTORY.attributes,
    "conglomerate_name",
)


def build_star_report(star: Warehouse, group_by: Sequence[str]) -> DataFrame:
    """Aggregate a star schema's institution count, revenue and net income by period and any `REPORT_ATTRIBUTES`."""
    facts = read_table(star.spark, star.root, FACTS)
    for key, attributes in LINKED_ATTRIBUTES.items():
        if requested := [
            attribute for attribute in attributes if attribute in group_by
        ]:
            versions = (
                star.table(FOREIGN_KEYS[key])
                .read()
                .select(col("id").alias(key), *requested)
            )
            # Facts that predate the dimension history have null keys. Negated IDs also never match, but avoid skew.
            facts = facts.withColumn(key, coalesce(key, -col("id"))).join(
                versions, key, "left"
            )
    return facts.groupBy("date", *group_by).agg(
        count("*").alias("institutions"),
        total(sum_columns(REVENUE_MEASURES)).alias("revenue"),
        total("net_income").alias("net_income"),
    )


def revenue_by_group_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch star schema and aggregate revenue by period, conglomerate, state and control type."""
    star = Warehouse.scratch(spark)
    load_star(data_dir, star)
    return build_star_report(star, ["conglomerate_name", "state", "control_type"])


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and profit by period and head-office state as of that period.

    Statements with an unknown state are grouped under null, so each period still sums to the market total.
    """
    addresses = get_head_offices_by_root(
        build_head_office_history(read_head_offices(spark, data_dir)), "state"
    )
    facts = as_of_join(
        build_unlinked_facts(read_statements(spark, data_dir)),
        "root",
        "date",
        {"address": addresses},
    )
    return facts.groupBy("date", "address.state").agg(
        count("*").alias("institutions"),
        count_if(col("net_income") < 0).alias("loss_makers"),
        total(sum_columns(REVENUE_MEASURES)).alias("revenue"),
        total("net_income").alias("net_income"),
    )


def revenue_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, its breakdown, profit and margin by period and the entity and control type valid then.

    Statements that predate a company's first version have null types, so each period still sums to the market total.
    """
    companies = get_companies_by_root(
        build_company_history(read_registry(spark, data_dir)),
        "entity_type",
        "control_type",
    )
    facts = as_of_join(
        build_unlinked_facts(read_statements(spark, data_dir)),
        "root",
        "date",
        {"company": companies},
    )
    totals = facts.groupBy("date", "company.entity_type", "company.control_type").agg(
        count("*").alias("institutions"),
        total(sum_columns(REVENUE_MEASURES)).alias("revenue"),
        total("credit_operations_revenue").alias("credit_revenue"),
        total(sum_columns(FEE_MEASURES)).alias("fee_revenue"),
        total("net_income").alias("net_income"),
    )
    return totals.withColumn("margin", safe_divide("net_income", "revenue"))

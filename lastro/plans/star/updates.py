"""Incremental star schema updates: new quarterly reports and late-arriving changes to company history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastro.operators.quality import raise_on_violations
from lastro.plans.companies.dimension import merge_snapshots
from lastro.plans.star.build import get_current_star, load_star
from lastro.plans.star.conglomerates import load_conglomerates
from lastro.plans.star.fact import key_metrics, load_facts, relink_companies
from lastro.plans.statements.cleaning import validate_statements
from lastro.plans.statements.loading import load_report_folder
from lastro.runtime import materialize, run_concurrently
from lastro.schemas.feeds import RESPONSES
from lastro.schemas.rejects import REJECTED_REPORT_LINES
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import FACTS
from lastro.schemas.statements import REPORTS
from lastro.sources.tables import read_table
from lastro.warehouse import Warehouse

# Tracks the report downloads already merged into a star schema.
MERGED_REPORTS = TableSpec("merged_reports", {"file_id": "bigint"})


def run_quarterly_load(folder: str, warehouse: Warehouse) -> None:
    """Load the reports in a folder and merge the unprocessed ones into the current star schema.

    Facts are upserted by institution and period and keep their IDs. Other facts are retained, even if a newer
    download no longer contains their line. Downloads are marked as merged last, so the next run completes an
    interrupted one.
    """
    load_report_folder(folder, warehouse)
    star = get_current_star(warehouse)
    reports = warehouse.table(REPORTS).read()
    merge_log = star.table(MERGED_REPORTS)
    pending = materialize(reports.join(merge_log.read(), "file_id", "left_anti"))
    if pending.isEmpty():
        return
    lines = pending.filter("line_no IS NOT NULL")
    accepted, rejected = validate_statements(lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside(REJECTED_REPORT_LINES, rejected, pending),
        lambda: load_conglomerates(lines, star),
    )
    # Include previously merged reports in deduplication so the result does not depend on arrival order.
    candidates = validate_statements(reports).accepted.join(
        accepted.select("root", "period").distinct(), ["root", "period"]
    )
    load_facts(candidates, star, keep_others=True)
    merge_log.append(pending.filter("line_no IS NULL"))


def repair_star(responses: DataFrame, warehouse: Warehouse) -> None:
    """Merge registry snapshots into the current company history, relink the facts and validate all foreign keys.

    Not atomic: until it completes, a fact may reference a shortened or deleted version. Rerun it if interrupted.
    """
    star = get_current_star(warehouse)
    merge_snapshots(responses, star)
    relink_companies(star)
    raise_on_violations(key_metrics(star.table(FACTS).read(), star), FACTS.name)


def relink_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving snapshots to a scratch star schema and return each fact with its resulting company version.

    `action` is `relinked` if that version's start date differs from that of the previously referenced version, and
    `kept` otherwise.
    """
    star = Warehouse.scratch(spark)
    previous_links = load_star(data_dir, star).select(
        "id", col("company_from").alias("old_company_from")
    )
    repair_star(read_table(spark, data_dir, RESPONSES), star)
    versions = star.companies.read().selectExpr(
        "cnpj", "id AS company_id", "registration_name", "legal_status"
    )
    # Include the tax ID in the join key to avoid skew from facts with a null `company_id`.
    facts = (
        star.table(FACTS)
        .read()
        .join(previous_links, "id")
        .join(versions, ["cnpj", "company_id"], "left")
    )
    return facts.selectExpr(
        *("id", "cnpj", "date", "company_id", "company_from", "old_company_from"),
        *("registration_name", "legal_status", "net_income"),
        "if(company_from <=> old_company_from, 'kept', 'relinked') AS action",
    )

"""The revenue and profit fact table: one row per institution and period, linked to the three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, when, year

from lastro.functions.tax_ids import head_office_tax_id
from lastro.operators.combine import null_safe_join
from lastro.operators.history import END, START_DATE_COLUMN
from lastro.operators.numbering import add_row_numbers
from lastro.operators.quality import compute_foreign_key_metrics, raise_on_violations
from lastro.operators.temporal import as_of_join
from lastro.plans.companies.timelines import (
    get_companies_by_root,
    get_head_offices_by_root,
)
from lastro.plans.statements.cleaning import deduplicate_statements
from lastro.runtime import materialize
from lastro.schemas.star import CONGLOMERATES, FACT_LINES, FACTS, FOREIGN_KEYS
from lastro.schemas.statements import LINE_ITEMS
from lastro.sinks.id_series import IdSequence
from lastro.sinks.load_log import FACT_LOAD, latest_day
from lastro.warehouse import Warehouse

FACT_KEY = ["cnpj", "date"]


def build_unlinked_facts(statements: DataFrame) -> DataFrame:
    """Return one row per `root` and `date` with the measures and the names used to look up its conglomerate."""
    measures = (
        f"{LINE_ITEMS[line]} AS {measure}" for measure, line in FACT_LINES.items()
    )
    return deduplicate_statements(statements).selectExpr(
        "root",
        "period AS date",
        "instituicao AS institution_name",
        "conglomerado AS name",
        *measures,
    )


def link_facts(
    statements: DataFrame,
    addresses: DataFrame,
    companies: DataFrame,
    conglomerates: DataFrame,
) -> DataFrame:
    """Build facts with foreign keys to the dimension rows valid on their date, or null where none exists yet.

    The fact ID encodes the root, year and month, so the initial load, which is the largest, needs no sort.
    """
    versions = {
        "address": get_head_offices_by_root(addresses, "id"),
        "company": get_companies_by_root(companies, "id"),
    }
    facts = as_of_join(
        build_unlinked_facts(statements), "root", "date", versions
    ).withColumns(
        {
            "id": col("root").cast("bigint") * 1_000_000
            + year("date") * 100
            + month("date"),
            "cnpj": head_office_tax_id("root"),
            **{f"{name}_id": col(name)["id"] for name in versions},
            **{f"{name}_from": col(name)[START_DATE_COLUMN] for name in versions},
        }
    )
    memberships = conglomerates.selectExpr(
        "institution_cnpj AS cnpj",
        "institution_name",
        "name",
        "id AS conglomerate_id",
        "name AS conglomerate_name",
    )
    return FACTS.conform(
        null_safe_join(facts, memberships, ["cnpj", "institution_name", "name"], "left")
    )


def key_metrics(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute null and orphan metrics for the three foreign keys against the stored dimensions."""
    return compute_foreign_key_metrics(
        facts,
        {column: warehouse.table(spec).read() for column, spec in FOREIGN_KEYS.items()},
    )


def load_facts(
    statements: DataFrame, warehouse: Warehouse, keep_others: bool = False
) -> DataFrame:
    """Link statements to the stored dimensions and overwrite the facts for their periods.

    With `keep_others`, facts of other institutions in those periods are retained. Existing facts keep their IDs, and
    incremental loads assign new IDs above all previously issued ones. Foreign keys are validated before the commit,
    and the latest period is logged after it. Returns all facts in the periods written.
    """
    table = warehouse.table(FACTS)
    dimensions = (
        warehouse.addresses.read(),
        warehouse.companies.read(),
        warehouse.table(CONGLOMERATES).read(),
    )
    facts = link_facts(statements, *dimensions)
    if table.exists():
        facts = materialize(facts.drop("id"))
        existing = _filter_to_fact_periods(facts, table.read())
        inserts = add_row_numbers(
            facts.join(existing, FACT_KEY, "left_anti"),
            FACT_KEY,
            "id",
            IdSequence(table).last_issued(),
        )
        retained = existing.join(facts, FACT_KEY, "left_anti").filter(lit(keep_others))
        facts = (
            facts.join(existing.select("id", *FACT_KEY), FACT_KEY)
            .unionByName(inserts)
            .unionByName(retained)
        )
    stored = _upsert_facts(facts, warehouse)
    warehouse.log.record(FACT_LOAD, latest_day(stored, "date"))
    return stored


def relink_companies(warehouse: Warehouse) -> None:
    """Update each stored fact to reference the company version now valid on its date, leaving other columns as is.

    All facts are compared using only their key columns, and only periods with changes are rewritten.
    """
    facts = warehouse.table(FACTS).read()
    versions = {
        "company": warehouse.companies.read().select(
            "cnpj", START_DATE_COLUMN, END, "id"
        )
    }
    linked = as_of_join(facts.select(*FACT_KEY, "company_id"), "cnpj", "date", versions)
    changed = materialize(
        linked.filter("NOT company_id <=> company.id").select(
            *FACT_KEY, "company", lit(True).alias("moved")
        )
    )
    if changed.isEmpty():
        return
    new_values = {
        "company_id": col("company.id"),
        "company_from": col("company")[START_DATE_COLUMN],
    }
    updates = {
        column: when(col("moved"), value).otherwise(col(column))
        for column, value in new_values.items()
    }
    _upsert_facts(
        _filter_to_fact_periods(changed, facts)
        .join(changed, FACT_KEY, "left")
        .withColumns(updates),
        warehouse,
    )


def _filter_to_fact_periods(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter `facts` to the periods in `df`, collected as literals (at most one per month) for partition pruning."""
    return facts.filter(
        col("date").isin(
            [period for (period,) in df.select("date").distinct().collect()]
        )
    )


def _upsert_facts(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.table(FACTS).upsert(
        facts,
        lambda staged: raise_on_violations(key_metrics(staged, warehouse), FACTS.name),
    )

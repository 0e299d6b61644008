"""Tests for building, reloading and publishing the star schema."""

import uuid
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from lastro.operators.quality import ConstraintViolation
from lastro.plans.star import fact
from lastro.plans.star.build import build_star, get_current_star, load_star
from lastro.plans.star.conglomerates import load_conglomerates
from lastro.plans.star.fact import link_facts, load_facts
from lastro.plans.star.reports import build_star_report
from lastro.plans.star.updates import repair_star, run_quarterly_load
from lastro.plans.statements.cleaning import read_current_statements
from lastro.schemas.feeds import BANKS, REGISTRY, RESPONSES
from lastro.schemas.rejects import REJECTED_REPORT_LINES
from lastro.schemas.star import COMPANY_GROUPS, CONGLOMERATES, FACTS, STAR_TABLES
from lastro.schemas.statements import STATEMENTS
from tests.support.builders import (
    make_entity,
    make_df,
    make_office,
    make_reply,
    report_line,
    make_report_text,
    statement,
    write_tables,
)
from tests.support.compare import collect_sorted
from tests.support.stops import stopped_before_commit


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write source tables for one bank that is first listed in February and moves to another state on June 1."""
    tables = {
        BANKS.name: [
            make_office("00000001", "2023-02-01", uf="SP"),
            make_office("00000001", "2023-06-01 12:00", uf="RJ"),
        ],
        REGISTRY.name: [make_entity("1", "2023-02-01")],
        STATEMENTS.name: [
            statement("1", period, conglomerado="GRUPO", a1=10, j=1)
            for period in ("12/2022", "03/2023", "06/2023")
        ],
    }
    return str(write_tables(tmp_path / "data", tables))


def test_interrupted_build_is_not_published_and_resumes_without_rebuilding(
    data_dir, warehouse
):
    with stopped_before_commit(FACTS):
        build_star(data_dir, warehouse, "monday")
    assert not get_current_star(warehouse).addresses.versions.exists()
    build_star(data_dir, warehouse, "monday")
    star = get_current_star(warehouse)
    assert [
        len(table.folders())
        for table in (star.addresses.observations, *map(star.table, STAR_TABLES))
    ] == [1] * 5
    assert collect_sorted(
        star.table(COMPANY_GROUPS).read(), "conglomerate", "is_conglomerate_leader"
    ) == [("GRUPO", True)]
    assert collect_sorted(
        build_star_report(star, ["state", "registration_name"]),
        "date",
        "state",
        "registration_name",
    ) == [
        (date(2022, 12, 1), None, None),
        (date(2023, 3, 1), "SP", "BANCO A"),
        (date(2023, 6, 1), "RJ", "BANCO A"),
    ]


def test_constraint_violation_keeps_previous_build_published(data_dir, warehouse):
    def link_facts_with_orphan_key(*args):
        return link_facts(*args).withColumn("company_id", lit(404))

    build_star(data_dir, warehouse, "good")
    with patch.object(fact, "link_facts", link_facts_with_orphan_key), pytest.raises(
        ConstraintViolation, match="orphan_company_id"
    ):
        build_star(data_dir, warehouse, "bad")
    assert get_current_star(warehouse).root.endswith("/good")


def test_reloading_a_period_replaces_its_facts(spark, data_dir, warehouse):
    load_star(data_dir, warehouse)
    load_facts(make_df(spark, STATEMENTS, [statement("2", "03/2023", j=7)]), warehouse)
    assert [
        income
        for _, income in collect_sorted(
            warehouse.table(FACTS).read(), "date", "net_income"
        )
    ] == [1, 7, 1]


def test_conglomerate_membership_ids_are_stable_across_loads(spark, warehouse):
    first_batch = [
        statement("5", "03/2023", conglomerado="B", instituicao=None),
        statement("6", None, conglomerado=" "),
    ]
    for statements in (
        first_batch,
        first_batch,
        [*first_batch, statement("05", "?", conglomerado="A", instituicao=None)],
    ):
        load_conglomerates(make_df(spark, STATEMENTS, statements), warehouse)
    assert collect_sorted(warehouse.table(CONGLOMERATES).read(), "id", "name") == [
        (1, "B"),
        (2, "A"),
    ]


def test_quarterly_load_merges_reports_exactly_once_after_interruption(
    data_dir, warehouse, tmp_path
):
    ids = [
        fact_id
        for (fact_id,) in collect_sorted(
            load_star(data_dir, warehouse.adopt(data_dir, STATEMENTS)), "id"
        )
    ]
    (tmp_path / "reports").mkdir()
    lines = (
        report_line("01", "03/2023", "-5,00"),
        report_line("0", "06/2023", "7,00"),
        report_line("x"),
    )
    (tmp_path / "reports" / "dados_06-2023.csv").write_text(make_report_text(*lines))
    with stopped_before_commit(FACTS):
        run_quarterly_load(str(tmp_path / "reports"), warehouse)
    expected = [(ids[0], 1), (ids[1], -5), (ids[2], 1), (ids[2] + 1, 7)]
    for _ in range(2):
        run_quarterly_load(str(tmp_path / "reports"), warehouse)
        assert (
            collect_sorted(warehouse.table(FACTS).read(), "id", "net_income")
            == expected
        )
    assert len(warehouse.table(FACTS).folders()) == 2
    assert collect_sorted(
        warehouse.table(REJECTED_REPORT_LINES).read(), "line_no", "reason"
    ) == [(6, "no tax root")]
    reloaded = load_facts(
        read_current_statements(warehouse.spark, warehouse.root), warehouse
    )
    assert collect_sorted(reloaded, "id", "net_income") == expected


def test_repair_relinks_facts_after_late_arriving_company_snapshot(
    spark, data_dir, warehouse
):
    before = load_star(data_dir, warehouse)
    late_responses = make_df(
        spark,
        RESPONSES,
        [
            make_reply(
                REGISTRY,
                "2024-06-01",
                [make_entity("1", "2023-01-01"), make_entity("1", "2023-06-01", "B")],
            )
        ],
    )
    with stopped_before_commit(FACTS):
        repair_star(late_responses, warehouse)
    for _ in range(2):
        repair_star(late_responses, warehouse)
    after = warehouse.table(FACTS).read()
    assert collect_sorted(after, "company_id", "company_from") == [
        (None, None),
        (2, date(2023, 1, 1)),
        (3, date(2023, 6, 1)),
    ]
    assert collect_sorted(after.drop("company_id", "company_from")) == collect_sorted(
        before.drop("company_id", "company_from")
    )
    assert len(warehouse.table(FACTS).folders()) == 2

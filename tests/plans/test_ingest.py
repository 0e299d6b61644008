"""Test idempotency and failure recovery of the loads from raw responses to staging."""

from datetime import date
from pathlib import Path

from lastro.plans.ingest.backfill import (
    BACKFILL_LOAD,
    SNAPSHOTS,
    backfill,
    land_snapshots,
)
from lastro.plans.ingest.bronze import BRONZE, land_responses
from lastro.plans.ingest.marks import advance_watermarks
from lastro.plans.ingest.staging import (
    BRANCH_IDS,
    HEAD_OFFICES,
    assign_branch_ids,
    compact_branches,
    load_head_offices,
    screen_branches,
)
from lastro.schemas.feeds import REGISTRY_BACKFILL, BANKS, BRANCHES, REGISTRY, RESPONSES
from lastro.schemas.star import LOAD_LOG
from lastro.sinks.load_log import BRANCH_LOAD, get_load_dates
from lastro.sources.tables import read_registry
from tests.support.builders import make_df, head_offices, make_office, make_reply, table
from tests.support.compare import collect_sorted
from tests.support.stops import stopped_before_commit


def branches(spark, *rows):
    """Build a DataFrame of staged branches from (code, day, street) tuples."""
    records = [
        {"cnpj": "1", "sequencial_cnpj": code, "data": day, "endereco": street}
        for code, day, street in rows
    ]
    return make_df(spark, BRANCHES.table, records)


def snapshot(day: str, *cnpj_roots: str, **overrides) -> dict:
    return make_reply(
        REGISTRY,
        "2024-06-01",
        [{"cnpj_raiz": cnpj_root, "data": day} for cnpj_root in cnpj_roots],
        as_of=day,
        **overrides,
    )


def test_responses_land_once_unchanged_and_partitioned_by_feed_and_date(
    spark, warehouse
):
    responses = [
        make_reply(BANKS, "2024-06-01 23:59", body=" é\r\n\0"),
        make_reply(BRANCHES, "2024-06-02", body=None),
    ]
    land_responses(make_df(spark, RESPONSES, responses[:1]), warehouse)
    assert land_responses(make_df(spark, RESPONSES, responses), warehouse).count() == 1
    assert collect_sorted(warehouse.table(BRONZE).read(), "body") == [
        (None,),
        (" é\r\n\0",),
    ]
    assert list(
        Path(warehouse.root).glob(
            "*/*/entity_set=Agencias/snapshot_date=2024-06-02/*.parquet"
        )
    )


def test_backfill_handles_out_of_order_dates_and_resumes_after_failure(
    spark, warehouse
):
    def run_backfill(start_day: int, end_day: int, *responses: dict) -> None:
        land_snapshots(make_df(spark, RESPONSES, responses), warehouse)
        backfill(
            warehouse.table(SNAPSHOTS).read(),
            warehouse,
            date(2020, 1, start_day),
            date(2020, 1, end_day),
        )

    failed_response = snapshot("2020-01-02", "b", http_status=503)
    out_of_range_response = snapshot("2020-01-09", "z")
    run_backfill(
        2,
        3,
        snapshot("2020-01-01", "a"),
        failed_response,
        snapshot("2020-01-03", "a", "b", "c"),
        out_of_range_response,
    )
    assert collect_sorted(get_load_dates(warehouse.log.read(), BACKFILL_LOAD)) == [
        (date(2020, 1, 3),)
    ]
    with stopped_before_commit(LOAD_LOG):
        run_backfill(1, 3, snapshot("2020-01-02", "b"))
    run_backfill(1, 3)
    assert collect_sorted(
        warehouse.table(REGISTRY_BACKFILL).read(), "cnpj_raiz", "data", "first_snapshot"
    ) == [
        (cnpj_root, f"2020-01-0{day}", date(2020, 1, day))
        for day, cnpj_root in enumerate("abc", start=1)
    ]
    assert get_load_dates(warehouse.log.read(), BACKFILL_LOAD).count() == 3
    assert collect_sorted(read_registry(spark, warehouse.root), "cnpj_raiz") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_head_office_reload_overwrites_only_the_reloaded_date(spark, warehouse):
    initial_df = head_offices(
        spark,
        make_office("1", "2024-01-01"),
        make_office("2", "2024-01-02"),
        make_office("3", None),
    )
    load_head_offices(initial_df, warehouse)
    load_head_offices(
        head_offices(
            spark,
            make_office("4", "2024-01-02", "é"),
            make_office("4 ", "2024-01-02", "E"),
        ),
        warehouse,
    )
    stored_df = warehouse.table(HEAD_OFFICES).read()
    assert collect_sorted(stored_df, "cnpj", "copies") == [("1", 1), ("3", 1), ("4", 2)]


def test_repeated_compaction_accumulates_seen_dates_and_counts(spark, warehouse):
    staging_table = warehouse.table(BRANCHES.table)
    staging_table.append(
        branches(
            spark, ("1", "2024-01-05", "A"), ("1", "2024-01-09", "A"), ("1", "bad", "A")
        )
    )
    with stopped_before_commit(BRANCHES.table):
        compact_branches(warehouse)
    assert staging_table.read().count() == 3
    compact_branches(warehouse)
    staging_table.append(branches(spark, ("1", "2024-01-02", "A")))
    compacted_df = compact_branches(warehouse)
    assert collect_sorted(compacted_df, "first_seen", "last_seen", "copies") == [
        (date(2024, 1, 2), date(2024, 1, 9), 4)
    ]
    assert collect_sorted(staging_table.read(), "data") == [("2024-01-02",)]


def test_branch_id_assignment_is_sequential_and_idempotent(spark, warehouse):
    first_df = screen_branches(
        branches(spark, ("b", "2024-01-01", ""), ("a", "2024-01-02", ""))
    ).accepted
    second_df = screen_branches(
        branches(spark, ("a", "2023-01-01", ""), ("c", "2024-01-03", ""))
    ).accepted
    assigned_counts = [
        assign_branch_ids(batch_df, warehouse, batch_id).count()
        for batch_id, batch_df in enumerate([first_df, second_df, second_df])
    ]
    assert assigned_counts == [2, 1, 0]
    assert collect_sorted(
        warehouse.table(BRANCH_IDS).read(), "id", "sequencial_cnpj"
    ) == [(1, "b"), (2, "a"), (3, "c")]


def test_no_rows_are_pending_after_advancing_watermark(spark, warehouse):
    dates_by_load = {
        BRANCH_LOAD: table(
            spark, "day date", [(date(2024, 1, 1),), (date(2024, 1, 2),), (None,)]
        )
    }
    backlogs = [
        collect_sorted(
            advance_watermarks(dates_by_load, warehouse),
            "old_mark",
            "pending_rows",
            "new_mark",
        )
        for _ in range(2)
    ]
    assert backlogs == [
        [(None, 2, date(2024, 1, 2))],
        [(date(2024, 1, 2), 0, date(2024, 1, 2))],
    ]
    assert warehouse.log.read().count() == 1


def test_backfill_reprocesses_date_when_new_response_lands(spark, warehouse):
    for response in (
        snapshot("2020-01-01", "a", row_cap=1),
        snapshot("2020-01-01", "a", "b"),
    ):
        land_snapshots(make_df(spark, RESPONSES, [response]), warehouse)
        backfill(
            warehouse.table(SNAPSHOTS).read(),
            warehouse,
            date(2020, 1, 1),
            date(2020, 1, 1),
        )
    assert collect_sorted(warehouse.table(REGISTRY_BACKFILL).read(), "cnpj_raiz") == [
        ("a",),
        ("b",),
    ]
    assert get_load_dates(warehouse.log.read(), BACKFILL_LOAD).count() == 1

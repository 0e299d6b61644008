"""Test the daily address loads."""

from datetime import date

from lastro.functions.dates import in_date_range
from lastro.plans.addresses.daily_run import run_daily_load
from lastro.plans.addresses.dimension import (
    CURRENT_ADDRESSES,
    build_head_office_history,
    load_addresses,
    load_new_addresses,
    refresh_current_addresses,
)
from lastro.schemas.feeds import BANKS, BRANCHES, HEAD_OFFICE_FEEDS, RESPONSES
from lastro.schemas.rejects import REJECTED_HEAD_OFFICES
from lastro.schemas.star import ADDRESS_HISTORY, LOAD_LOG
from lastro.sinks.load_log import BRANCH_LOAD, HEAD_OFFICE_LOAD
from lastro.sources.tables import read_head_offices, read_table
from lastro.warehouse import Warehouse
from tests.support.builders import make_df, head_offices, make_office, make_reply
from tests.support.compare import get_physical_plan, collect_sorted
from tests.support.stops import stopped_before_commit


def versions(warehouse: Warehouse) -> list[tuple]:
    """Return each address version as (id, CNPJ root, house number, start day of month, end day of month)."""
    rows = collect_sorted(
        warehouse.addresses.read(),
        "id",
        "cnpj",
        "number",
        "registration_date",
        "date_end",
    )
    return [(*fields, start.day, end and end.day) for *fields, start, end in rows]


def make_daily_replies(
    day: int, house_number: int, complete: bool = True
) -> list[dict]:
    """Build one day's responses with a single bank record. If not `complete`, the last feed returns HTTP 503."""
    fetched_at = f"2024-06-{day:02} 08:00"
    other_responses = [
        make_reply(feed, fetched_at) for feed in HEAD_OFFICE_FEEDS if feed is not BANKS
    ]
    other_responses[-1]["http_status"] = 200 if complete else 503
    return [
        make_reply(
            BANKS, fetched_at, [{"cnpj": "1", "endereco": f"RUA A, {house_number}"}]
        ),
        *other_responses,
    ]


def test_load_is_idempotent_after_failure_between_write_and_log_commit(
    spark, warehouse
):
    initial_rows = [
        make_office("1", "2024-01-01 08:00", "RUA A, 1"),
        make_office(" ", "2024-01-01"),
        make_office("3", None),
    ]
    load_new_addresses(head_offices(spark, *initial_rows), warehouse)
    same_day_office = make_office("2", "2024-01-01 20:00", "RUA A, 2")
    moved_office = make_office("1", "2024-01-05", "RUA A, 9")
    staged_df = head_offices(spark, *initial_rows, same_day_office, moved_office)
    with stopped_before_commit(LOAD_LOG):
        load_new_addresses(staged_df, warehouse)
    assert warehouse.log.mark(HEAD_OFFICE_LOAD) == date(2024, 1, 1)
    for _ in range(2):
        load_new_addresses(staged_df, warehouse)
        assert versions(warehouse) == [
            (1, "1", 1, 1, 4),
            (2, "1", 9, 5, None),
            (3, "2", 2, 1, None),
        ]
    assert collect_sorted(warehouse.log.read(), "load_date") == [
        (date(2024, 1, 1),),
        (date(2024, 1, 5),),
    ]
    assert collect_sorted(warehouse.table(REJECTED_HEAD_OFFICES).read(), "reason") == [
        ("no load time",),
        ("no tax root",),
    ]


def test_empty_load_writes_no_log_entry(spark, warehouse):
    load_addresses(head_offices(spark), warehouse)
    assert not warehouse.log.exists()


def test_head_offices_and_branches_use_separate_watermarks(spark, warehouse):
    warehouse.log.record(HEAD_OFFICE_LOAD, date(2024, 1, 2))
    warehouse.log.record(BRANCH_LOAD, date(2024, 1, 3))
    offices_df = head_offices(
        spark, *(make_office("1", f"2024-01-0{day}", f"RUA A, {day}") for day in (1, 2))
    )
    branch_rows = [
        {
            "cnpj": "1",
            "sequencial_cnpj": "7",
            "data": f"2024-01-0{day}",
            "numero": f"{day}0",
        }
        for day in (2, 4)
    ]
    load_new_addresses(
        offices_df, warehouse, make_df(spark, BRANCHES.table, branch_rows)
    )
    assert collect_sorted(warehouse.addresses.read(), "address_type", "number") == [
        ("AGENCIA", 40),
        ("SEDE", 2),
    ]
    assert [
        warehouse.log.mark(load_name).day
        for load_name in (HEAD_OFFICE_LOAD, BRANCH_LOAD)
    ] == [2, 4]


def test_address_load_is_deferred_until_all_four_feeds_succeed(spark, warehouse):
    responses = [
        *make_daily_replies(1, 10),
        *make_daily_replies(2, 20, complete=False),
        *make_daily_replies(3, 30),
        *make_daily_replies(4, 40, False),
    ]
    responses_df = make_df(spark, RESPONSES, responses)
    for day in (1, 2):
        run_daily_load(responses_df, warehouse, date(2024, 6, day), date(2024, 6, day))
        assert versions(warehouse) == [(1, "1", 10, 1, None)]
    with stopped_before_commit(ADDRESS_HISTORY.table):
        run_daily_load(responses_df, warehouse, date(2024, 6, 3))
    run_daily_load(responses_df, warehouse, date(2024, 6, 3))
    assert versions(warehouse) == [
        (1, "1", 10, 1, 1),
        (2, "1", 20, 2, 2),
        (3, "1", 30, 3, None),
    ]
    assert warehouse.table(BANKS.table).read().count() == 4


def test_interrupted_refresh_leaves_current_addresses_unchanged(spark, warehouse):
    old_df, new_df = (
        build_head_office_history(
            head_offices(spark, make_office(cnpj_root, "2024-01-01"))
        )
        for cnpj_root in ("old", "new")
    )
    refresh_current_addresses(old_df, warehouse)
    with stopped_before_commit(CURRENT_ADDRESSES):
        refresh_current_addresses(new_df, warehouse)
    assert collect_sorted(warehouse.table(CURRENT_ADDRESSES).read(), "cnpj") == [
        ("old",)
    ]
    refresh_current_addresses(new_df, warehouse)
    assert collect_sorted(warehouse.table(CURRENT_ADDRESSES).read(), "cnpj") == [
        ("new",)
    ]


def test_history_plan_pushes_down_watermark_filter_and_shuffles_twice(spark, data_root):
    staged_df = read_head_offices(spark, str(data_root / "sf0.001")).filter(
        in_date_range("data", date(2023, 6, 30))
    )
    plan = get_physical_plan(build_head_office_history(staged_df))
    assert plan.count("GreaterThanOrEqual(data,2023-06-30") == len(HEAD_OFFICE_FEEDS)
    assert plan.count("Exchange") == 2
    assert "telefone" not in plan


def test_deferred_rows_before_watermark_are_loaded_on_next_complete_day(
    spark, warehouse
):
    load_addresses(head_offices(spark, make_office("2", "2024-06-05")), warehouse)
    responses_df = make_df(
        spark,
        RESPONSES,
        [*make_daily_replies(3, 30, complete=False), *make_daily_replies(6, 30)],
    )
    for day in (3, 6):
        run_daily_load(responses_df, warehouse, date(2024, 6, day), date(2024, 6, day))
    assert versions(warehouse) == [(1, "2", 1, 5, None), (2, "1", 30, 3, None)]


def test_incremental_daily_loads_match_single_batch_load(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.01")
    days = [date(2024, 6, day) for day in range(1, 7)]
    responses_df = read_table(spark, sample_dir, RESPONSES)
    daily_warehouse, batch_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stepwise", "at once")
    )
    for warehouse, date_ranges in [
        (daily_warehouse, zip(days, days, strict=True)),
        (batch_warehouse, [(days[0], days[-1])]),
    ]:
        warehouse.adopt(sample_dir, *(feed.table for feed in HEAD_OFFICE_FEEDS))
        warehouse.log.record(HEAD_OFFICE_LOAD, days[3])
        for start_date, end_date in date_ranges:
            run_daily_load(responses_df, warehouse, start_date, end_date)
    assert (
        collect_sorted(daily_warehouse.addresses.read().drop("id"))
        == collect_sorted(batch_warehouse.addresses.read().drop("id"))
        != []
    )

"""Tests that streaming results match batch results despite out-of-order input and restarts."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from random import Random

import pytest

from lastro.schemas.feeds import HEAD_OFFICE_FEEDS, REGISTRY
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import ADDRESS_HISTORY
from lastro.schemas.statements import STATEMENT_FILES
from lastro.schemas.tolls import PAYMENT_FILE, PLAZA_FILE, TOLL_FILES, VEHICLE_FILE
from lastro.sources.tables import stream_head_offices, stream_table
from lastro.sql_specs import load_sql
from lastro.streaming.feeds import (
    REGISTRY_STATE,
    WEEKLY_VOLUME,
    start_address_history,
    start_registry_state,
    start_weekly_volume,
)
from lastro.streaming.files import (
    COMPLETED_DELIVERIES,
    PASSAGES,
    PERIOD_TOTALS,
    REPORT_TOTALS,
    PENDING_FILES,
    start_statement_reports,
    start_toll_deliveries,
    get_pending_deliveries,
)
from tests.support.builders import (
    append_part_file,
    make_payment_line,
    make_toll_file,
    write_tables,
)
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.hostile import generate_fuzz_tables
from tests.support.stops import stopped_before_commit

TABLES = generate_fuzz_tables(seed=2)
HEAD_OFFICE_TABLES = [feed.table for feed in HEAD_OFFICE_FEEDS]


@pytest.fixture
def whole(tmp_path) -> Path:
    return write_tables(tmp_path / "whole", TABLES)


@pytest.fixture
def trickle(spark, warehouse, tmp_path) -> Callable:
    """Stream randomly ordered input in three runs, failing the second just before it commits to `stop_at`."""

    def run(
        start_stream: Callable, input_specs: Sequence[TableSpec], stop_at: TableSpec
    ) -> None:
        read_stream = (
            stream_head_offices
            if len(input_specs) > 1
            else partial(stream_table, spec=input_specs[0])
        )

        def process_batch(batch_index: int) -> None:
            for spec in input_specs:
                shuffled_rows = Random(1).sample(
                    TABLES[spec.name], len(TABLES[spec.name])
                )
                append_part_file(
                    tmp_path / "arriving", spec, shuffled_rows[batch_index::3]
                )
            start_stream(
                read_stream(spark, str(tmp_path / "arriving")), warehouse
            ).awaitTermination()

        process_batch(0)
        with stopped_before_commit(stop_at):
            process_batch(1)
        process_batch(2)

    return run


def test_address_history(trickle, warehouse, whole):
    trickle(start_address_history, HEAD_OFFICE_TABLES, stop_at=ADDRESS_HISTORY.table)
    versions_df = warehouse.addresses.read()
    assert_matches_sql(
        versions_df.drop("id"),
        f"SELECT * EXCLUDE (id) FROM ({load_sql('address_dimension')})",
        whole,
    )
    assert versions_df.select("id").distinct().count() == versions_df.count()


def test_registry_state(trickle, warehouse, whole):
    trickle(start_registry_state, [REGISTRY.table], stop_at=REGISTRY_STATE)
    assert_matches_sql(
        warehouse.table(REGISTRY_STATE).read(), load_sql("stream_registry_state"), whole
    )


def test_weekly_volume(trickle, warehouse, whole):
    trickle(start_weekly_volume, HEAD_OFFICE_TABLES, stop_at=WEEKLY_VOLUME)
    assert_matches_sql(
        warehouse.table(WEEKLY_VOLUME).read(),
        load_sql("stream_weekly_feed_volume"),
        whole,
    )


def test_statement_reports(trickle, warehouse, whole):
    trickle(start_statement_reports, [STATEMENT_FILES], stop_at=REPORT_TOTALS)
    assert_matches_sql(
        warehouse.table(PERIOD_TOTALS).read(),
        load_sql("stream_statement_reports"),
        whole,
    )


@pytest.mark.parametrize(
    "stop_at", [COMPLETED_DELIVERIES, PENDING_FILES], ids=lambda spec: spec.name
)
def test_toll_deliveries(trickle, warehouse, whole, stop_at):
    trickle(start_toll_deliveries, [TOLL_FILES], stop_at)
    assert_matches_sql(
        warehouse.table(PASSAGES).read(), load_sql("stream_toll_deliveries"), whole
    )


def test_delivery_is_processed_exactly_once_after_all_files_arrive(
    spark, warehouse, tmp_path
):
    def ingest_files(*file_names: str) -> None:
        append_part_file(
            tmp_path,
            TOLL_FILES,
            [make_toll_file(1, name, make_payment_line(1)) for name in file_names],
        )
        start_toll_deliveries(
            stream_table(spark, str(tmp_path), TOLL_FILES), warehouse
        ).awaitTermination()

    ingest_files(VEHICLE_FILE, PAYMENT_FILE, "leiame.txt")
    assert collect_sorted(get_pending_deliveries(warehouse)) == [(1, [PLAZA_FILE])]
    assert warehouse.table(PASSAGES).read().count() == 0
    ingest_files(PLAZA_FILE)
    ingest_files(VEHICLE_FILE, PAYMENT_FILE, PLAZA_FILE)
    assert collect_sorted(get_pending_deliveries(warehouse)) == []
    assert warehouse.table(PASSAGES).read().count() == 1

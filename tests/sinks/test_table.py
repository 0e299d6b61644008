from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from lastro.runtime import run_concurrently
from lastro.schemas.spec import TableSpec
from lastro.sinks.load_log import BRANCH_LOAD, HEAD_OFFICE_LOAD
from tests.support.builders import table
from tests.support.compare import in_order, collect_sorted
from tests.support.stops import stopped_before_commit

NOTES = TableSpec("notes", {"key": "int", "text": "string"}, key=("key",))


@pytest.fixture
def notes(spark):
    return lambda *rows: table(spark, "key int, text string", rows)


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.table(NOTES).exists()
    assert warehouse.table(NOTES).read().dtypes == list(NOTES.types.items())
    assert collect_sorted(warehouse.table(NOTES).read()) == []


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_upsert_replaces_only_rows_with_matching_keys(warehouse, notes, partition_by):
    target = warehouse.table(replace(NOTES, partition_by=partition_by))
    target.append(notes((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    target.upsert(notes((1, "e"), (None, "f")))
    target.append(notes((1, "g")))
    target.upsert(notes())
    assert collect_sorted(target.read()) == [(None, "f"), (1, "e"), (1, "g"), (2, "c")]


def test_replace_accepts_rows_read_from_same_table(warehouse, notes):
    target = warehouse.table(NOTES)
    target.append(notes((1, "a"), (2, "b")))
    snapshot_df = target.read()
    target.replace(snapshot_df.filter("key = 2"))
    assert collect_sorted(target.read()) == [(2, "b")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]
    assert len(target.superseded()) == 1


def test_interrupted_or_rejected_write_preserves_existing_rows(warehouse, notes):
    def fail_validation(_df):
        raise ValueError("refused")

    target = warehouse.table(NOTES)
    target.append(notes((1, "old")))
    with stopped_before_commit(NOTES):
        target.replace(notes((1, "stopped")))
    with pytest.raises(ValueError, match="refused"):
        target.replace(notes((1, "refused")), fail_validation)
    target.append(notes((2, "new")))
    assert collect_sorted(target.read()) == [(1, "old"), (2, "new")]


def test_append_once_is_idempotent_after_interruption(warehouse, notes):
    target = warehouse.table(NOTES)
    with stopped_before_commit(NOTES):
        target.append_once(notes((1, "a")), batch_id=1)
    for batch_id in (1, 1, 11):
        target.append_once(notes((batch_id, "a")), batch_id)
    assert collect_sorted(target.read()) == [(1, "a"), (11, "a")]


def test_compaction_keeps_only_current_rows(warehouse, notes):
    target = warehouse.table(NOTES)
    for row in [(1, "a"), (2, "b"), (1, "c")]:
        target.upsert(notes(row))
    target.compact()
    assert len(target.folders()) == 1
    assert collect_sorted(target.read()) == [(1, "c"), (2, "b")]


def test_concurrent_appends_are_all_committed(spark, warehouse, notes):
    run_concurrently(
        spark,
        *(partial(warehouse.table(NOTES).append, notes((key, "a"))) for key in range(6))
    )
    assert collect_sorted(warehouse.table(NOTES).read()) == [
        (key, "a") for key in range(6)
    ]


def test_csv_files_have_header_and_round_trip_text(warehouse, notes):
    rows = list(
        enumerate(
            [
                " a ",
                " ",
                'say "b", c',
                "back\\slash",
                "two\nlines",
                "cr\r",
                "#hash",
                "é",
                "null",
                None,
            ]
        )
    )
    target = warehouse.table(replace(NOTES, file_format="csv"))
    assert collect_sorted(target.replace(notes(*rows))) == in_order(rows)
    assert {
        file.read_text().partition("\n")[0] for file in Path(target.path).rglob("*.csv")
    } == {"key,text"}


def test_watermarks_are_per_target_and_monotonic(warehouse):
    for day in (date(2024, 1, 5), date(2024, 1, 5), None, date(2024, 1, 2)):
        warehouse.log.record(HEAD_OFFICE_LOAD, day)
    assert warehouse.log.read().count() == 2
    assert warehouse.log.mark(HEAD_OFFICE_LOAD) == date(2024, 1, 5)
    assert warehouse.log.mark(HEAD_OFFICE_LOAD, not_after=date(2024, 1, 4)) == date(
        2024, 1, 2
    )
    assert warehouse.log.mark(BRANCH_LOAD) is None

"""Tests for continuing to load an address dimension built by another tool, in a warehouse or in place in a database."""

import uuid
from datetime import date

import pytest

from lastro.cli import main
from lastro.plans.addresses.dimension import load_addresses, load_new_addresses
from lastro.plans.addresses.takeover import migrate_address_dimension
from lastro.schemas.rejects import REJECTED_VERSIONS
from lastro.schemas.star import ADDRESS_HISTORY, LOAD_LOG
from lastro.sinks.load_log import BRANCH_LOAD, COMPANY_LOAD, HEAD_OFFICE_LOAD
from tests.support.builders import append_part_file, make_df, head_offices, make_office
from tests.support.compare import collect_sorted
from tests.support.stops import stopped_before_commit

HISTORY_TABLE = ADDRESS_HISTORY.table
LOAD_LOG_ROWS = [
    {"load_date": date(2024, 1, 5), **target._asdict()}
    for target in (HEAD_OFFICE_LOAD, COMPANY_LOAD)
]


def version(
    version_id: int | None, cnpj: str, day: int | None, house_number: int
) -> dict:
    start_date = day and date(2024, 1, day)
    return {
        "id": version_id,
        "cnpj": cnpj,
        "address_type": "SEDE",
        "registration_date": start_date,
        "street": "RUA A",
        "number": house_number,
    }


def summarize_versions(versions_df) -> list[tuple]:
    """Return (id, tax root, house number, start day, end day) per version, with dates as days of the month."""
    rows = collect_sorted(
        versions_df, "id", "cnpj", "number", "registration_date", "date_end"
    )
    return [(*fields, start.day, end and end.day) for *fields, start, end in rows]


def test_migrated_dimension_keeps_ids_and_resumes_after_watermark(
    spark, warehouse, tmp_path
):
    valid_versions = [
        version(10, "1", 1, 7),
        version(30, "1", 3, 7),
        version(40, "1", 5, 8),
    ]
    append_part_file(
        tmp_path,
        HISTORY_TABLE,
        [
            *valid_versions,
            version(20, "1", 3, 6),
            version(90, " ", 1, 1),
            version(50, "2", None, 1),
        ],
    )
    append_part_file(tmp_path, LOAD_LOG, LOAD_LOG_ROWS)
    adopt_args = [
        "adopt",
        "--data",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--tables",
        HISTORY_TABLE.name,
    ]
    with stopped_before_commit(LOAD_LOG):
        main(adopt_args)
    staged = head_offices(
        spark,
        *(
            make_office("1", f"2024-01-0{day}", f"RUA A, {house_number}")
            for day, house_number in [(5, 1), (6, 8), (8, 7)]
        ),
    )
    for load in (load_new_addresses, load_addresses):
        main(adopt_args)
        load(staged, warehouse)
        expected = [
            (10, "1", 7, 1, 2),
            (30, "1", 7, 3, 4),
            (40, "1", 8, 5, 7),
            (91, "1", 7, 8, None),
        ]
        assert summarize_versions(warehouse.addresses.read()) == expected
    rejected = collect_sorted(warehouse.table(REJECTED_VERSIONS).read(), "id", "reason")
    assert rejected == [
        (20, "superseded on the same day"),
        (50, "no start date"),
        (90, "no tax root"),
    ]
    watermarks = [
        warehouse.log.mark(load)
        for load in (HEAD_OFFICE_LOAD, BRANCH_LOAD, COMPANY_LOAD)
    ]
    assert watermarks == [date(2024, 1, 8), None, None]


def test_migration_does_not_overwrite_natively_built_dimension(spark, warehouse):
    warehouse.addresses.versions.replace(make_df(spark, HISTORY_TABLE, []))
    with pytest.raises(FileExistsError):
        migrate_address_dimension(
            make_df(spark, HISTORY_TABLE, []),
            make_df(spark, LOAD_LOG, LOAD_LOG_ROWS),
            warehouse,
        )

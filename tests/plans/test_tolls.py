"""End-to-end tests for the toll jobs, from input folders to CSV. The delivery and its corrupt copies are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from lastro.plans.tolls.consolidation import (
    read_archive_lines,
    consolidate_folder,
    parse_archives,
)
from lastro.plans.tolls.extracts import extract_folder
from lastro.schemas.rejects import REJECTED_ARCHIVES
from lastro.schemas.tolls import PAYMENT_FILE, PLAZA_FILE, VEHICLE_FILE
from tests.support.builders import make_payment_line, table, tar_archive, zip_archive
from tests.support.compare import in_order, collect_sorted

DELIVERY = {
    VEHICLE_FILE: (
        "Vehicle type,Rowid,Timestamp,Anonymized Vehicle number\r\n"
        '"ônibus, duplo",1,2024-01-01 10:00:00,007\r\n\r\n'
        ",x,2024-02-30 10:00:00\r\n"
    ),
    PLAZA_FILE: "Tollplaza code\tTollplaza id\tNumber of axles\nP,1\t4001\t2\n",
    PAYMENT_FILE: "\n".join(
        [
            make_payment_line(1),
            make_payment_line(2, "", "V2"),
            make_payment_line(3)[:59],
        ]
    ),
}
PASSAGES = [
    (
        1,
        "1",
        "2024-01-01 10:00:00",
        "007",
        "ÔNIBUS, DUPLO",
        "2",
        "4001",
        "P,1",
        "TAG",
        "VC001",
    ),
    (2, "x", "2024-02-30 10:00:00", *[None] * 6, "V2"),
    (3, *[None] * 7, "TA", None),
]


@pytest.fixture
def archives(tmp_path) -> str:
    """Write the delivery as ZIP and tar archives with swapped extensions, plus a truncated copy and an empty file."""
    folder = tmp_path / "archives"
    folder.mkdir()
    members = [(f"dados/{name}", text.encode()) for name, text in DELIVERY.items()]
    (folder / "zipped.tgz").write_bytes(zip_archive(members))
    (folder / "tarred.zip").write_bytes(tar_archive(members))
    (folder / "cut.zip").write_bytes(zip_archive(members)[:-9])
    (folder / "empty.zip").touch()
    return str(folder)


def test_consolidation_joins_by_position_and_is_idempotent(archives, warehouse):
    for _ in range(2):
        passages = consolidate_folder(archives, warehouse)
    assert collect_sorted(passages.drop("archive_id")) == in_order(PASSAGES * 2)
    assert collect_sorted(warehouse.table(REJECTED_ARCHIVES).read(), "file_name") == [
        ("cut.zip",),
        ("empty.zip",),
    ]
    csv_tables = {
        file.relative_to(warehouse.root).parts[0]
        for file in Path(warehouse.root).rglob("*.csv")
    }
    assert csv_tables == {
        "toll_consolidated",
        "toll_archive_vehicles",
        "toll_archive_plazas",
        "toll_archive_payments",
    }


def test_read_archive_lines_returns_all_lines_of_every_member(archives, warehouse):
    lines = [
        (f"dados/{name}", *line)
        for name, text in DELIVERY.items()
        for line in enumerate(text.splitlines(), 1)
    ]
    assert collect_sorted(
        read_archive_lines(archives, warehouse), "member", "line_no", "line"
    ) == in_order(lines * 2)


def test_extracts_cast_types_and_keep_rows_with_invalid_values(warehouse, tmp_path):
    folder = tmp_path / "deliveries"
    (folder / "17").mkdir(parents=True)
    for name, text in DELIVERY.items():
        (folder / "17" / name).write_text(text)
    assert collect_sorted(extract_folder(str(folder), warehouse, "vehicles")) == [
        (17, 1, 1, datetime(2024, 1, 1, 10), 7, "ônibus, duplo"),
        (17, 2, None, None, None, None),
    ]
    assert collect_sorted(extract_folder(str(folder), warehouse, "plazas")) == [
        (17, 1, 2, 4001, "P,1")
    ]


def test_parsed_rows_do_not_depend_on_chunk_size(spark):
    archives_df = table(
        spark,
        "content binary",
        [(tar_archive((name, text.encode()) for name, text in DELIVERY.items()),)],
    )
    assert collect_sorted(
        parse_archives(archives_df, lines_per_row=1)
    ) == collect_sorted(parse_archives(archives_df))
    assert collect_sorted(
        parse_archives(archives_df), "line_no", "vehicles", "plazas"
    ) == [
        (1, True, True),
        (2, True, False),
        (3, False, False),
    ]

"""Tests for loading statement files and for storing and exporting statements."""

import csv
import os
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from lastro.plans.statements.cleaning import (
    CLEAN_STATEMENTS,
    SORTED_EXPORT,
    export_sorted_statements,
    load_clean_statements,
)
from lastro.plans.statements.loading import (
    load_export_folder,
    load_report_folder,
    load_reports,
    read_stored_reports,
)
from lastro.schemas.rejects import REJECTED_STATEMENTS
from lastro.schemas.statements import NET_INCOME, REPORTS, STATEMENT_FILES, STATEMENTS
from lastro.sources.reports import EXPORT_NAME, EXPORT_ROWS, export_rows
from lastro.sources.tables import read_statements, read_table
from lastro.sql_specs import load_sql
from lastro.warehouse import Warehouse
from tests.support.builders import (
    download,
    make_df,
    report_line,
    make_report_text,
    statement,
)
from tests.support.compare import assert_query_matches_sql, collect_sorted
from tests.support.stops import stopped_before_commit


def loaded_reports(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    load_reports(read_table(spark, data_dir, STATEMENT_FILES), warehouse)
    return read_stored_reports(warehouse)


def parsed_exports(spark, data_dir):
    exports = read_table(spark, data_dir, STATEMENT_FILES).filter(
        f"file_name = '{EXPORT_NAME}'"
    )
    return export_rows(exports.select("file_id", "content"))


@pytest.mark.parametrize(
    ("rows", "sql"),
    [(loaded_reports, "latest_report_rows"), (parsed_exports, "export_rows")],
)
def test_parsed_files_match_sql_spec(spark, datasets, rows, sql):
    assert_query_matches_sql(spark, rows, load_sql(sql), datasets)


def test_only_newer_download_replaces_report_even_if_empty(spark, warehouse):
    def load_and_get_codes(*downloads: dict) -> list[str]:
        load_reports(make_df(spark, STATEMENT_FILES, downloads), warehouse)
        return [
            code for (code,) in collect_sorted(read_stored_reports(warehouse), "codigo")
        ]

    other_folder_download = download(
        "2024-06-01", make_report_text(report_line("9")), folder="outro"
    )
    assert load_and_get_codes(
        download("2024-06-02", make_report_text(report_line("1"), report_line("2"))),
        other_folder_download,
    ) == list("129")
    assert load_and_get_codes(
        download("2024-06-01", make_report_text(report_line("0")))
    ) == list("129")
    restated = download("2024-06-03", make_report_text(report_line("3"), footer=False))
    with stopped_before_commit(REPORTS):
        load_and_get_codes(restated)
    assert load_and_get_codes(restated) == load_and_get_codes(restated) == list("39")
    assert load_and_get_codes(download("2024-06-04", "")) == ["9"]


def test_read_statements_unions_loaded_reports_with_statement_table(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "dados_03-2024.csv").write_text(
        make_report_text(report_line("007", net_income="-1.234,50"))
    )
    (folder / "notes.csv").write_text(make_report_text(report_line("8")))
    warehouse.table(STATEMENTS).append(
        make_df(spark, STATEMENTS, [statement("1", "12/2023", j=5)])
    )
    for _ in range(2):
        load_report_folder(str(folder), warehouse)
    statements = read_statements(spark, warehouse.root)
    assert collect_sorted(statements, "codigo", NET_INCOME) == [
        ("007", Decimal("-1234.50")),
        ("1", 5),
    ]


def test_export_load_reads_only_data_rows_and_is_idempotent(warehouse, tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / EXPORT_NAME).write_text(
        "\n\n".join(["header", *(f"BANCO,{code}" for code in range(1, 1400))])
    )
    for _ in range(2):
        stored = load_export_folder(str(folder), warehouse)
    assert collect_sorted(stored, "row_no", "codigo") == [
        (row_no, str(row_no)) for row_no in range(1, EXPORT_ROWS + 1)
    ]


def test_reprocessing_a_period_overwrites_only_that_period(spark, warehouse):
    first_batch = [
        statement("1", "12/2023"),
        statement("2", "03/2024"),
        statement("x", "03/2024"),
        statement("4", "?"),
    ]
    load_clean_statements(make_df(spark, STATEMENTS, first_batch), warehouse)
    second_batch = [
        statement("3", "03/2024", j=1),
        statement("03", "03/2024", j=2),
        statement("x", "03/2024"),
    ]
    load_clean_statements(make_df(spark, STATEMENTS, second_batch), warehouse)
    stored = warehouse.table(CLEAN_STATEMENTS).read()
    assert collect_sorted(stored, "root", "source_rows", "conflicting") == [
        ("00000001", 1, False),
        ("00000003", 2, True),
    ]
    assert collect_sorted(warehouse.table(REJECTED_STATEMENTS).read(), "reason") == [
        ("no tax root",),
        ("no valid period",),
    ]


def test_export_is_globally_sorted_when_read_in_file_name_order(
    spark, warehouse, many_partitions
):
    codes = [str(code) for code in Random(1).choices(range(40), k=200)] + ["bad"]
    export_sorted_statements(
        make_df(spark, STATEMENTS, [statement(code, "03/2024") for code in codes]),
        warehouse,
    )
    files = sorted(Path(warehouse.table(SORTED_EXPORT).path).rglob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(row["position"]) for row in rows] == list(range(1, len(codes) + 1))
    assert [row["cnpj"] for row in rows] == sorted(
        (row["cnpj"] for row in rows), reverse=True
    )


def test_newer_empty_file_removes_previously_loaded_rows(warehouse, tmp_path):
    report_path = tmp_path / "downloads" / "2024" / "q1" / "dados_03-2024.csv"
    report_path.parent.mkdir(parents=True)
    counts = []
    for mtime, text in enumerate(
        [make_report_text(report_line("1")), ""], 1_700_000_000
    ):
        report_path.write_text(text)
        os.utime(report_path, (mtime, mtime))
        counts.append(
            load_report_folder(str(tmp_path / "downloads"), warehouse).count()
        )
    assert counts == [1, 0]


def test_corrected_rerun_leaves_each_row_either_clean_or_rejected(spark, warehouse):
    for codes in (("1", "x"), ("y", "2")):
        rows = [
            statement(code, period)
            for code, period in zip(codes, ("12/2023", "03/2024"), strict=True)
        ]
        load_clean_statements(make_df(spark, STATEMENTS, rows), warehouse)
    assert collect_sorted(warehouse.table(CLEAN_STATEMENTS).read(), "root") == [
        ("00000002",)
    ]
    assert collect_sorted(warehouse.table(REJECTED_STATEMENTS).read(), "codigo") == [
        ("y",)
    ]

"""End-to-end CLI tests, from recorded API responses and report files to reporting on the published star schema."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from lastro.cli import build_parser, main
from lastro.commands import COMMANDS
from lastro.queries import discover_queries, parse_parameters
from lastro.schemas.star import FACTS


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"lastro {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (
            [
                "backfill-registry",
                "--first-day",
                "2017-01-01",
                "--last-day",
                "2024-05-08",
            ],
            "registry_backfill",
        ),
        (["integrate", "--first-day", "2024-01-01"], "head_offices"),
        (["clean-statements"], "statements"),
        (["companies"], "dim_empresa"),
        (["merge-companies", "--last-day", "2024-06-15"], "dim_empresa"),
        (["reconcile"], "reconciliation"),
        (["update-star"], "fato_receita_lucro"),
        (["export-statements"], "statement_export_csv"),
        (["stream", "weekly-volume", "--files", "1"], "weekly_feed_volume"),
        (["stream", "tolls"], "toll_passages"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else value,
)
def test_load_commands_populate_target_tables(
    spark, data_root, tmp_path, arguments, written
):
    main(
        [*arguments, "--data", str(data_root / "sf0.001"), "--warehouse", str(tmp_path)]
    )
    file_format = "csv" if written.endswith("csv") else "parquet"
    assert (
        spark.read.load(str(tmp_path / written), file_format, header=True).count() > 0
    )


def test_report_fails_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match=f"no table {FACTS.name}"):
        main(["report", "--warehouse", str(tmp_path / "nowhere")])


def test_query_parameter_types_are_inferred_from_defaults():
    queries = discover_queries()
    assert parse_parameters(queries["registry_sample"], ["fraction=1", "seed=7"]) == {
        "fraction": 1.0,
        "seed": 7,
    }
    assert parse_parameters(queries["calendar_coverage"], ["last_day=2025-01-31"]) == {
        "last_day": date(2025, 1, 31)
    }
    assert parse_parameters(queries["institution_lookup"], ["tax_id=001"]) == {
        "tax_id": "001"
    }
    with pytest.raises(ValueError, match="no parameter"):
        parse_parameters(queries["load_marks"], ["count=1"])


def test_query_writes_all_rows_and_never_overwrites_output(spark, data_root, tmp_path):
    arguments = [
        "query",
        "earliest_registry_rows",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        f"{tmp_path}/out",
    ]
    main([*arguments, "--params", "count=60"])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    assert pq.read_table(tmp_path / "out").num_rows == 60

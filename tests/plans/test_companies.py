"""Test merging late-arriving registry snapshots into the company history, and registry sampling."""

import shutil
import uuid

import pyarrow.parquet as pq

from lastro.plans.companies.dimension import (
    load_companies,
    load_new_companies,
    merge_snapshots,
)
from lastro.plans.companies.registry import registry_sample
from lastro.schemas.feeds import REGISTRY, RESPONSES
from lastro.schemas.rejects import REJECTED_REGISTRY
from tests.support.builders import make_arrow_table, make_entity, make_df, make_reply
from tests.support.compare import collect_sorted


def test_snapshot_merge_overrides_same_day_staged_rows_and_is_idempotent(
    spark, warehouse
):
    staged_rows = [
        make_entity("1", "2024-01-05", "A"),
        make_entity("1", "2024-01-09", "Z"),
        make_entity("2", "2024-01-01", "untouched"),
    ]
    load_companies(
        make_df(
            spark,
            REGISTRY.table,
            [*staged_rows, make_entity("x", "2024-01-01"), make_entity("3", "?")],
        ),
        warehouse,
    )
    late_response = make_reply(
        REGISTRY,
        "2024-06-01",
        [make_entity("01", "2024-01-02", " á "), make_entity("1", "2024-01-09", "B")],
    )
    for _ in range(2):
        merge_snapshots(make_df(spark, RESPONSES, [late_response]), warehouse)
        stored_rows = collect_sorted(
            warehouse.companies.read(),
            "id",
            "registration_name",
            "registration_date",
            "date_end",
        )
        assert [
            (version_id, name, start.day, end and end.day)
            for version_id, name, start, end in stored_rows
        ] == [
            (2, "B", 9, None),
            (3, "UNTOUCHED", 1, None),
            (4, "A", 2, 8),
        ]
    assert collect_sorted(warehouse.table(REJECTED_REGISTRY).read(), "reason") == [
        ("no tax root",),
        ("no valid date",),
    ]


def test_daily_load_does_not_skip_staged_rows_after_snapshot_merge(spark, warehouse):
    staged_rows = [
        make_entity("1", "2024-06-01", "OLD"),
        make_entity("1", "2024-06-02", "NEW"),
    ]
    load_new_companies(make_df(spark, REGISTRY.table, staged_rows[:1]), warehouse)
    merge_snapshots(
        make_df(
            spark,
            RESPONSES,
            [
                make_reply(
                    REGISTRY, "2024-06-05", [make_entity("2", "2024-06-05", "OTHER")]
                )
            ],
        ),
        warehouse,
    )
    load_new_companies(make_df(spark, REGISTRY.table, staged_rows), warehouse)
    assert collect_sorted(warehouse.companies.read(), "id", "registration_name") == [
        (1, "OLD"),
        (2, "OTHER"),
        (3, "NEW"),
    ]


def test_same_named_files_are_sampled_independently_regardless_of_table_location(
    spark, tmp_path
):
    for partition_id in range(300):
        partition_dir = (
            tmp_path / "here" / f"{REGISTRY.name}.parquet" / f"part={partition_id}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(
                REGISTRY.table, [make_entity(str(partition_id), None)] * 3
            ),
            partition_dir / "part-0.parquet",
        )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    original_sample, copied_sample = (
        collect_sorted(registry_sample(spark, str(tmp_path / location)), "cnpj_raiz")
        for location in ("here", "there")
    )
    assert original_sample == copied_sample
    assert 60 <= len(original_sample) <= 120

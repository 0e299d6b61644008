"""Tests for the SCD Type 2 dimension store, whose history must not depend on how observations are batched."""

import re
from datetime import date
from itertools import groupby
from random import Random

import pytest

from lastro.schemas.spec import TableSpec
from lastro.schemas.star import HistorySpec
from lastro.sinks.dimension import DimensionStore
from tests.support.builders import table
from tests.support.compare import configured, get_physical_plan, collect_sorted
from tests.support.stops import stopped_before_commit

COLUMNS = {
    "id": "bigint",
    "key": "string",
    "registration_date": "date",
    "date_end": "date",
    "value": "string",
}
SPEC = HistorySpec(
    TableSpec("history", COLUMNS, key=("key",)),
    attributes=("value",),
    precedence_type="int",
)


@pytest.fixture
def dimension(spark, tmp_path):
    return DimensionStore(spark, str(tmp_path), SPEC)


def merge(dimension: DimensionStore, *observations: tuple) -> None:
    """Merge (key, day of January 2024, value, precedence) observations into the dimension."""
    rows = [
        (key, date(2024, 1, day), value, precedence)
        for key, day, value, precedence in observations
    ]
    dimension.merge(
        table(
            dimension.versions.spark,
            "key string, day date, value string, precedence int",
            rows,
        )
    )


def versions(dimension: DimensionStore) -> list[tuple]:
    rows = collect_sorted(
        dimension.read(), "key", "registration_date", "date_end", "value"
    )
    return [(key, start.day, end and end.day, value) for key, start, end, value in rows]


def ids(dimension: DimensionStore) -> dict[tuple, int]:
    return {
        (row.key, row.registration_date.day): row.id
        for row in dimension.read().collect()
    }


def reference_versions(observations: list[tuple]) -> list[tuple]:
    daily_values = {
        (key, day): value
        for key, day, value, _ in sorted(observations, key=lambda o: (o[3], o[2] or ""))
    }
    runs = groupby(
        sorted(daily_values), key=lambda key_day: (key_day[0], daily_values[key_day])
    )
    starts = [(*next(days), value) for (_, value), days in runs]
    return [
        (key, start, next_start - 1 if next_key == key else None, value)
        for (key, start, value), (next_key, next_start, _) in zip(
            starts, [*starts[1:], (None,) * 3], strict=True
        )
    ]


def test_unchanged_values_are_collapsed_and_reverted_value_creates_new_version(
    dimension,
):
    merge(
        dimension,
        ("k", 1, "A", 0),
        ("k", 5, "A", 0),
        ("k", 10, None, 0),
        ("k", 12, None, 0),
        ("k", 20, "A", 0),
    )
    assert versions(dimension) == [
        ("k", 1, 9, "A"),
        ("k", 10, 19, None),
        ("k", 20, None, "A"),
    ]


def test_skewed_key_is_deduplicated_per_day_before_windowing(spark, dimension):
    skewed_df = spark.range(200_000).selectExpr(
        "'hot' AS key",
        "date_add('2024-01-01', int(id % 3)) AS day",
        "string(id % 3) AS value",
        "int(id) AS precedence",
    )
    assert dimension.merge(skewed_df).count() == 3
    assert versions(dimension) == [
        ("hot", 1, 1, "0"),
        ("hot", 2, 2, "1"),
        ("hot", 3, None, "2"),
    ]


def test_late_arriving_row_splits_existing_version(dimension):
    merge(dimension, ("k", 1, "A", 0), ("k", 9, "A", 0))
    merge(dimension, ("k", 5, "B", 0))
    assert versions(dimension) == [
        ("k", 1, 4, "A"),
        ("k", 5, 8, "B"),
        ("k", 9, None, "A"),
    ]
    assert ids(dimension) == {("k", 1): 1, ("k", 5): 2, ("k", 9): 3}


def test_deleted_version_id_is_not_reused(dimension):
    merge(dimension, ("k", 1, "A", 0), ("k", 5, "B", 0))
    merge(dimension, ("k", 5, "A", 1))
    assert versions(dimension) == [("k", 1, None, "A")]
    merge(dimension, ("k", 7, "C", 0))
    assert ids(dimension) == {("k", 1): 1, ("k", 7): 3}


def test_merge_writes_only_changed_keys_and_is_idempotent(spark, dimension):
    merge(
        dimension, ("moved", 1, "A", 0), ("confirmed", 1, "A", 0), ("silent", 1, "A", 0)
    )
    for _ in range(2):
        merge(dimension, ("moved", 2, "B", 0), ("confirmed", 2, "A", 0))
    merge(dimension)
    _, second_write = dimension.versions.folders()
    assert collect_sorted(spark.read.parquet(second_write), "key") == [
        ("moved",),
        ("moved",),
    ]


def test_interrupted_merge_is_not_visible_and_can_be_retried(dimension):
    merge(dimension, ("k", 1, "A", 0))
    with stopped_before_commit(SPEC.table):
        merge(dimension, ("k", 5, "B", 0))
    assert versions(dimension) == [("k", 1, None, "A")]
    merge(dimension, ("k", 5, "B", 0))
    assert versions(dimension) == [("k", 1, 4, "A"), ("k", 5, None, "B")]


def test_out_of_order_batches_match_full_rebuild_and_keep_ids_stable(
    dimension, many_partitions
):
    rng = Random(1)
    observations = []
    previous_ids = {}
    for first_day in (15, 1, 22, 8):
        days = range(first_day, first_day + 10)
        batch = [
            (
                rng.choice("abcdef"),
                rng.choice(days),
                rng.choice(["A", "A", "B", None]),
                rng.randrange(2),
            )
            for _ in range(40)
        ]
        merge(dimension, *batch)
        observations += batch
        assert versions(dimension) == reference_versions(observations)
        current_ids = ids(dimension)
        assert len(set(current_ids.values())) == len(current_ids)
        for version, version_id in current_ids.items():
            assert (
                version_id == previous_ids[version]
                if version in previous_ids
                else version_id not in previous_ids.values()
            )
        previous_ids = current_ids


def test_deleted_version_id_is_not_reused_after_compaction(dimension):
    merge(dimension, ("k", 1, "A", 0), ("k", 5, "B", 0))
    merge(dimension, ("k", 5, "A", 1))
    dimension.versions.compact()
    merge(dimension, ("other", 7, "C", 0))
    assert ids(dimension) == {("k", 1): 1, ("other", 7): 3}


def test_merge_prunes_observation_partitions_of_earlier_years(spark, dimension):
    merge(dimension, ("k", 5, "A", 0))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            dimension._revised_histories(dimension.observations.read())
        )
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2024", plan)
    assert "GreaterThanOrEqual(day,2024-01-05)" in plan

import pytest
from pyspark.sql.functions import count

from lastro.operators import combine
from lastro.operators.dedup import min_row_per_key, max_row_per_key, find_new_rows
from tests.support.builders import table
from tests.support.compare import get_physical_plan, collect_sorted

ROWS = [
    ("k", None, 9),
    ("k", "a", None),
    ("k", "a", 1),
    ("k", "a", 1),
    (None, None, None),
]


def test_max_row_per_key_orders_nulls_first(spark):
    deduped_df = max_row_per_key(
        table(spark, "key string, x string, y int", ROWS),
        ["key"],
        ["x", "y"],
        count("*"),
    )
    assert collect_sorted(deduped_df) == [(None, None, None, 1), ("k", "a", 1, 4)]
    assert "partial_max" in get_physical_plan(deduped_df)


def test_min_row_per_key_orders_nulls_last(spark):
    deduped_df = min_row_per_key(
        table(spark, "key string, x string, y int", ROWS), ["key"], ["x", "y"]
    )
    assert collect_sorted(deduped_df) == [(None, None, None), ("k", "a", 1)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_find_new_rows_compares_values_exactly(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", broadcast_rows)
    existing_df = table(
        spark, "x string, y string", [("a", None), ("a", None), ("b", "c")]
    )
    new_rows = [(None, "a"), ("A", None), ("a", ""), ("bc", "")]
    incoming_df = table(
        spark, "x string, y string", [("a", None), ("b", "c"), *new_rows]
    )
    assert (
        collect_sorted(find_new_rows(incoming_df, existing_df, ["x", "y"])) == new_rows
    )


def test_row_hash_is_computed_once_per_join_side(spark):
    existing_df = spark.range(9).selectExpr("string(id) AS x")
    assert (
        get_physical_plan(
            find_new_rows(table(spark, "x string", [("1",)]), existing_df, ["x"])
        ).count("sha2")
        == 2
    )

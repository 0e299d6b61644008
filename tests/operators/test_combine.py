import pytest

from lastro.operators import combine
from lastro.operators.combine import (
    apply_bloom_filter,
    broadcast_if_small,
    null_safe_join,
    salted_join,
    tagged_union,
)
from tests.support.builders import table
from tests.support.compare import max_partition_rows, get_physical_plan, collect_sorted


def test_tagged_union_matches_columns_by_name(spark):
    dfs_by_tag = {
        "a": table(spark, "x int, y int", [(1, 2)]),
        "b": table(spark, "y int", [(3,), (3,)]),
    }
    assert collect_sorted(tagged_union(dfs_by_tag)) == [
        ("a", 1, 2),
        ("b", None, 3),
        ("b", None, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, many_partitions, how
):
    keys = ["hot"] * 200 + [None] * 30 + ["cold", "unmatched"]
    skewed_df = table(
        spark, "key string, n int", [(key, n) for n, key in enumerate(keys)]
    )
    lookup_df = table(
        spark,
        "key string, label int",
        [("hot", 1), (None, 2), ("cold", 3), ("cold", 4), ("unused", 5)],
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        null_safe_join(skewed_df, lookup_df, ["key"], how)
    )
    assert max_partition_rows(joined_df) < 100


def test_salted_join_supports_unhashable_columns(spark, many_partitions):
    unhashable_exprs = [
        "map('n', id) AS tags",
        "struct(map('n', id) AS tags) AS whole",
        "parse_json(string(id)) AS json",
    ]
    skewed_df = spark.range(200).selectExpr("'hot' AS key", "id", *unhashable_exprs)
    joined_df = salted_join(
        skewed_df, table(spark, "key string, label int", [("hot", 1)]), ["key"]
    )
    assert collect_sorted(joined_df, "id", "tags.n", "label") == [
        (n, n, 1) for n in range(200)
    ]


def test_broadcast_if_small_respects_row_threshold(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 3)
    plans = {
        size: get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(size)), "id")
        )
        for size in (3, 4)
    }
    assert "Broadcast" in plans[3]
    assert "Broadcast" not in plans[4]


@pytest.mark.parametrize(("words", "others"), [(combine.FILTER_WORDS, 0), (1, 1000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, others
):
    monkeypatch.setattr(combine, "FILTER_WORDS", words)
    keys = [(None, None), ("a", None), (None, 1), *(("a", n) for n in range(1000))]
    df = table(
        spark,
        "key string, n bigint",
        [*keys, *keys, *(("other", n) for n in range(1000))],
    )
    filtered_rows = collect_sorted(
        apply_bloom_filter(
            df, table(spark, "key string, n int", [*keys, *keys[:9]]), ["key", "n"]
        )
    )
    assert [row for row in filtered_rows if row[0] != "other"] == collect_sorted(
        df.filter("NOT key <=> 'other'")
    )
    assert len(filtered_rows) == 2 * len(keys) + others

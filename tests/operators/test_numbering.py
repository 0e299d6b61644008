from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import desc, lit, rank, spark_partition_id

from lastro.operators import combine
from lastro.operators.numbering import get_max_id, add_row_numbers, rank_descending
from tests.support.builders import table
from tests.support.compare import get_physical_plan, collect_sorted


def test_row_numbers_are_consecutive_and_ordered_across_partitions(
    spark, many_partitions
):
    values = Random(1).sample(range(1000), 300)
    numbered_df = add_row_numbers(
        table(spark, "value int", [(value,) for value in values]),
        ["value"],
        "id",
        after=10,
    )
    assert collect_sorted(numbered_df, "id", "value") == list(
        enumerate(sorted(values), start=11)
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert get_max_id(numbered_df) == 310


def test_skewed_sort_key_spans_multiple_partitions(spark, many_partitions):
    numbered_df = add_row_numbers(
        spark.range(400, numPartitions=8).select(lit("same").alias("value")),
        ["value"],
        "id",
    )
    assert collect_sorted(numbered_df, "id") == [(number,) for number in range(1, 401)]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_row_numbers_are_stable_across_task_retries(spark, many_partitions):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert collect_sorted(add_row_numbers(flaky_df, [desc("id")], "number")) == [
        (value, 100 - value) for value in range(100)
    ]


def test_max_id_is_zero_for_empty_input(spark):
    assert (
        get_max_id(add_row_numbers(table(spark, "value int", []), ["value"], "id")) == 0
    )


def test_rank_descending_matches_window_rank(spark, many_partitions):
    rng = Random(2)
    values = [(rng.choice(["a", None]), rng.randrange(6)) for _ in range(100)]
    df = table(spark, "part string, value int", values)
    expected_df = df.withColumn(
        "place", rank().over(Window.partitionBy("part").orderBy(desc("value")))
    )
    assert collect_sorted(
        rank_descending(df, "value", "place", within=["part"])
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [
            ("a", 3),
            ("a", 1),
            ("a", None),
            ("", 2),
            (None, 2),
            (None, None),
            (None, None),
            *[("a", 2)] * 12,
        ],
    ],
    ids=["no rows", "nulls and a long tie"],
)
def test_rank_descending_handles_mix_of_tied_and_untied_rows(
    spark, many_partitions, monkeypatch, values
):
    monkeypatch.setattr(combine, "ROWS_PER_SLICE", 5)
    df = table(spark, "part string, value int", values)
    expected_df = df.withColumn(
        "place", rank().over(Window.partitionBy("part").orderBy(desc("value")))
    )
    assert collect_sorted(
        rank_descending(df, "value", "place", within=["part"])
    ) == collect_sorted(expected_df)


def test_rank_descending_avoids_extra_shuffle_with_few_ties(spark):
    df = table(
        spark, "part int, value int", [(value % 3, value) for value in [*range(300), 7]]
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        rank_descending(df, "value", "place", within=["part"])
    )

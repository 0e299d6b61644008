from datetime import date

import pytest
from pyspark.sql.functions import col

from lastro.operators.quality import (
    ConstraintViolation,
    compute_foreign_key_metrics,
    compute_id_metrics,
    compute_interval_metrics,
    raise_on_violations,
    validate_rows,
)
from tests.support.builders import table
from tests.support.compare import collect_sorted


def test_rows_are_accepted_or_rejected_with_first_failed_rule(spark):
    df = table(spark, "x int, y int", [(1, 1), (None, 0), (1, 0), (1, None)])
    accepted_df, rejected_df = validate_rows(
        df, {"no x": col("x") > 0, "no y": col("y") > 0}
    )
    assert collect_sorted(accepted_df) == [(1, 1)]
    assert collect_sorted(rejected_df) == [
        (None, 0, "no x"),
        (1, None, "no y"),
        (1, 0, "no y"),
    ]


def test_duplicate_and_null_ids_are_violations(spark):
    metrics_df = compute_id_metrics(
        table(spark, "id bigint", [(1,), (1,), (2,), (None,)])
    )
    assert dict(collect_sorted(metrics_df)) == {"row_count": 4, "repeated_ids": 2}
    with pytest.raises(ConstraintViolation, match="repeated_ids"):
        raise_on_violations(metrics_df, "the table")


@pytest.mark.parametrize(
    ("intervals", "broken"),
    [
        ([(1, 4), (5, None)], 0),
        ([(1, 3), (5, None)], 1),
        ([(1, 5), (5, None)], 1),
        ([(1, None), (1, None)], 1),
        ([(1, 4)], 1),
    ],
    ids=["sound", "gap", "overlap", "stored twice", "none open"],
)
def test_detects_invalid_intervals(spark, intervals, broken):
    rows = [
        ("k", date(2024, 1, start), end and date(2024, 1, end))
        for start, end in intervals
    ]
    metrics_df = compute_interval_metrics(
        table(spark, "key string, registration_date date, date_end date", rows), ["key"]
    )
    assert dict(collect_sorted(metrics_df))["broken_intervals"] == broken


def test_null_foreign_key_is_not_counted_as_orphan(spark):
    facts_df = table(spark, "link bigint", [(1,), (7,), (7,), (None,)])
    metrics_df = compute_foreign_key_metrics(
        facts_df, {"link": table(spark, "id bigint", [(1,), (1,)])}
    )
    assert dict(collect_sorted(metrics_df)) == {"null_link": 1, "orphan_link": 2}

from datetime import date

from lastro.operators.temporal import build_date_spine, overlap, as_of_join
from tests.support.builders import table
from tests.support.compare import collect_sorted


def january(day: int | None) -> date | None:
    return day and date(2024, 1, day)


def history(spark, *versions):
    rows = [
        ("k", january(start), january(end), value) for start, end, value in versions
    ]
    return table(
        spark, "key string, registration_date date, date_end date, value string", rows
    )


def test_as_of_join_includes_end_date_and_returns_null_in_gaps(spark):
    history_df = history(spark, (5, 9, "a"), (12, None, "b"))
    expected = {4: None, 5: "a", 9: "a", 10: None, 12: "b", 31: "b"}
    probe_df = table(
        spark,
        "key string, day date",
        [*(("k", january(day)) for day in expected), ("other", january(6))],
    )
    joined_df = as_of_join(probe_df, "key", "day", {"version": history_df})
    assert {
        day.day: value
        for day, value in collect_sorted(joined_df, "day", "version.value")
    } == expected | {6: None}


def test_overlap_intersects_validity_intervals(spark):
    left_df = history(spark, (1, 9, "a"), (10, None, "b"))
    right_df = history(spark, (4, 9, "x"), (10, 19, "y"), (20, None, "z"))
    intervals_df = overlap({"one": left_df, "other": right_df}, "key")
    assert collect_sorted(
        intervals_df, "valid_from", "valid_to", "one.value", "other.value"
    ) == [
        (january(4), january(9), "a", "x"),
        (january(10), january(19), "b", "y"),
        (january(20), None, "b", "z"),
    ]


def test_date_spine_follows_step_and_is_empty_for_reversed_range(spark):
    quarters_df = build_date_spine(
        spark, date(2023, 9, 1), date(2024, 3, 1), "3 months"
    )
    assert collect_sorted(quarters_df) == [
        (date(2023, 9, 1),),
        (date(2023, 12, 1),),
        (date(2024, 3, 1),),
    ]
    assert collect_sorted(build_date_spine(spark, january(2), january(1))) == []

"""Tests for parsing dates, amounts, lines and fields. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from lastro.functions.amounts import BRAZILIAN_FORMAT, PLAIN_FORMAT, parse_amount
from lastro.functions.dates import parse_day, parse_period, parse_time, week_start
from lastro.functions.lines import (
    before_line,
    filled_lines,
    fixed_field,
    split_fields,
    split_lines,
)
from tests.support.compare import evaluate_column_function


def test_parse_day_requires_valid_date_in_strict_format(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "29/02/2024",
            " 2024-02-29",
            "2024-02-29T00",
            "0000-01-01",
        ]
    )
    assert evaluate_column_function(spark, parse_day, expected) == expected


def test_parse_period_returns_first_day_of_month(spark):
    expected = {"03/2024": date(2024, 3, 1)} | dict.fromkeys(
        ["3/2024", "13/2024", "00/2024", "03/24", "03/2024\n"]
    )
    assert evaluate_column_function(spark, parse_period, expected) == expected


def test_parse_time_requires_valid_timestamp(spark):
    expected = {"2024-01-31 23:59:59": datetime(2024, 1, 31, 23, 59, 59)}
    expected |= dict.fromkeys(
        [
            "2024-01-31 24:00:00",
            "2024-01-31 23:59:60",
            "2024-02-30 10:00:00",
            "2024-01-31",
        ]
    )
    assert evaluate_column_function(spark, parse_time, expected) == expected


def test_weeks_start_on_monday(spark):
    expected = {
        "2024-01-07 23:59:59": date(2024, 1, 1),
        "2024-01-08 00:00:00": date(2024, 1, 8),
    }
    assert (
        evaluate_column_function(
            spark, lambda text: week_start(parse_time(text)), expected
        )
        == expected
    )


def test_parse_amount_handles_brazilian_format(spark):
    expected = {
        "-1.234,5": Decimal("-1234.50"),
        "1234,56": Decimal("1234.56"),
        "1.000.000": Decimal(1_000_000),
    }
    expected |= dict.fromkeys(["NI", "", "12.34", "1,234", " 7", "1e3", "9" * 19])
    assert (
        evaluate_column_function(
            spark, partial(parse_amount, number_format=BRAZILIAN_FORMAT), expected
        )
        == expected
    )


def test_parse_amount_never_rounds_plain_format(spark):
    expected = {
        "-1234.5": Decimal("-1234.50"),
        "9" * 18: Decimal("9" * 18),
        "1.234": None,
        "1,5": None,
        ".5": None,
    }
    assert (
        evaluate_column_function(
            spark, partial(parse_amount, number_format=PLAIN_FORMAT), expected
        )
        == expected
    )


def test_split_lines_ignores_trailing_newline(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\nb\n": ["a", "", "b"],
        "a\n\n": ["a", ""],
        "a\rb": ["a\rb"],
    }
    assert evaluate_column_function(spark, split_lines, expected) == expected


def test_filled_lines_drops_blank_lines(spark):
    assert evaluate_column_function(spark, filled_lines, ["\n a\r\n  \r\nb"]) == {
        "\n a\r\n  \r\nb": [" a", "b"]
    }


def test_footer_prefix_matches_only_at_line_start(spark):
    expected = {"a\nEND\nb\nEND": "a\n", "a END\nb": "a END\nb", "END\na": ""}
    assert (
        evaluate_column_function(spark, partial(before_line, prefix="END"), expected)
        == expected
    )


def test_split_fields_unquotes_only_fully_quoted_fields(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;""b""";c': ['a;"b"', "c"],
        'a"b;"";"c': ['a"b', "", '"c'],
    }
    assert (
        evaluate_column_function(spark, partial(split_fields, separator=";"), expected)
        == expected
    )


def test_fixed_field_returns_partial_value_for_short_line(spark):
    expected = {"éb c e": "c", "abc": "c", "ab": None, "ab   ": None}
    assert (
        evaluate_column_function(spark, partial(fixed_field, first=3, last=5), expected)
        == expected
    )

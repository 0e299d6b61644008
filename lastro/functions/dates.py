"""Strict date parsing: input must match the expected format exactly and be a valid calendar date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, month, substring, trunc, when, year

from lastro.functions.columns import ColumnOrName, as_column, null_unless_matches

YEAR_PATTERN = "(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = f"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` string as a date."""
    return null_unless_matches(text, ISO_DATE_PATTERN).try_cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a `timestamp_ntz`."""
    return null_unless_matches(text, f"{ISO_DATE_PATTERN} {TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_period(text: ColumnOrName) -> Column:
    """Parse an `MM/yyyy` string as the first day of that month."""
    text = as_column(text)
    first_day = concat(
        substring(text, 4, 4), lit("-"), substring(text, 1, 2), lit("-01")
    )
    return when(
        text.rlike(rf"\A[0-9]{{2}}/{YEAR_PATTERN}\z"), first_day.try_cast("date")
    )


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, for period arithmetic."""
    return year(day) * 12 + month(day) - 1


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return trunc(as_column(timestamp).cast("date"), "week")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the day as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def end_of_day(day: date) -> Column:
    """Return the last microsecond of the day as a `timestamp_ntz` literal."""
    return lit(f"{day.isoformat()} 23:59:59.999999").cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of date type for None."""
    return lit(day and day.isoformat()).cast("date")


def in_date_range(
    timestamp: ColumnOrName, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether a `timestamp_ntz` is in the inclusive date range. An omitted bound leaves that side unbounded.

    The column is compared directly with literals, so the predicate is pushed down to the Parquet or JDBC scan.
    """
    timestamp = as_column(timestamp)
    predicate = lit(True)
    if first is not None:
        predicate &= timestamp >= start_of_day(first)
    if last is not None:
        predicate &= timestamp <= end_of_day(last)
    return predicate


def date_string_on_or_after(text: ColumnOrName, first: date | None) -> Column:
    """Check that a `yyyy-MM-dd` string is on or after `first`, if given. Compares strings for predicate pushdown."""
    return lit(True) if first is None else as_column(text) >= first.isoformat()

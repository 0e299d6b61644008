"""Parsing and exact summation of monetary amounts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, replace, try_divide, when

from lastro.functions.columns import ColumnOrName, as_column, null_unless_matches
from lastro.schemas.statements import AMOUNT_TYPE, TOTAL_TYPE


@dataclass(frozen=True)
class NumberFormat:
    """Separators used in formatted amounts. The thousands separator, if defined, is optional in the input."""

    decimal: str
    thousands: str = ""

    @property
    def pattern(self) -> str:
        grouped_pattern = (
            f"|[0-9]{{1,3}}(?:{re.escape(self.thousands)}[0-9]{{3}})++"
            if self.thousands
            else ""
        )
        return (
            f"-?(?:[0-9]++{grouped_pattern})(?:{re.escape(self.decimal)}[0-9]{{1,2}})?"
        )


BRAZILIAN_FORMAT = NumberFormat(decimal=",", thousands=".")
PLAIN_FORMAT = NumberFormat(decimal=".")


def parse_amount(text: ColumnOrName, number_format: NumberFormat) -> Column:
    """Parse an amount without rounding. Return null if it does not match the format or overflows."""
    amount_str = null_unless_matches(text, number_format.pattern)
    if number_format.thousands:
        amount_str = replace(amount_str, lit(number_format.thousands), lit(""))
    return replace(amount_str, lit(number_format.decimal), lit(".")).try_cast(
        AMOUNT_TYPE
    )


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the exact row-wise sum of the given amount columns, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(`{column}`, 0)" for column in columns)).cast(
        TOTAL_TYPE
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of an amount column, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to `[-limit, limit]`, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)

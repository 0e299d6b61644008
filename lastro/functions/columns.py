"""Small helpers shared by the column functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, inline, sha2, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as built-in Spark functions do. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def eval_once(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once. Use at most one per `select`.

    Spark inlines a column's expression into the filters and aggregates that reference it, and into each branch
    of an upstream union. That multiplies the cost of an expensive expression. Generator output is never inlined.
    """
    return explode(array(value))


def eval_each_once(*values: ColumnOrName) -> Column:
    """Like `eval_once`, but for several named expressions, producing one column for each."""
    return inline(array(struct(*values)))


def record(columns: Iterable[str]) -> Column:
    """Combine the columns into a struct. Structs compare field by field; nulls are equal and sort first."""
    return expr(f"struct({', '.join(f'`{column}`' for column in columns)})")


def record_hash(columns: Iterable[str]) -> Column:
    """Return the hex SHA-256 of the string columns. Values are length-prefixed to keep field boundaries unambiguous."""
    fields = (
        f"string(nvl(octet_length(`{column}`), -1)), `{column}`" for column in columns
    )
    return sha2(expr(f"concat_ws(':', {', '.join(fields)})"), 256)

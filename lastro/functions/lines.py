"""Functions for splitting file content into lines, and lines into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column
from lastro.functions.text import trimmed

QUOTE = '"'
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_on_newlines(content: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings. Splitting on a single character avoids the regex engine."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def split_lines(content: ColumnOrName) -> Column:
    """Split text into lines. A trailing newline does not produce an extra empty line."""
    content = as_column(content)
    terminator_length = (
        when(content.endswith("\r\n"), 2).when(content.endswith("\n"), 1).otherwise(0)
    )
    lines = split_on_newlines(left(content, length(content) - terminator_length))
    return when(content == "", array().cast("array<string>")).otherwise(lines)


def filled_lines(content: ColumnOrName) -> Column:
    """Split text into lines, dropping those that are empty or contain only spaces."""
    return F.filter(split_on_newlines(content), lambda line: trim(line) != "")


def before_line(content: ColumnOrName, prefix: str) -> Column:
    """Return the text before the first line that starts with the prefix, or the full text if no line does."""
    content = as_column(content)
    position = instr(concat(lit("\n"), content), f"\n{prefix}")
    return when(position == 0, content).otherwise(left(content, position - 1))


def split_fields(line: ColumnOrName, separator: str, quoted: bool = True) -> Column:
    """Split a delimited line into fields. If `quoted`, fields may be double-quoted, with quotes escaped by doubling.

    Unlike `from_csv`, this returns an array, so column positions can be resolved from each file's own header.
    """
    line = as_column(line)
    escaped_separator = re.escape(separator)
    plain_fields = split(line, escaped_separator)
    if not quoted:
        return plain_fields
    field_pattern = (
        f"({QUOTED_FIELD_PATTERN}|[^{escaped_separator}]*+){escaped_separator}"
    )
    raw_fields = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    return when(line.contains(QUOTE), transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def fixed_field(line: ColumnOrName, first: int, last: int) -> Column:
    """Extract and trim the fixed-width field from `first` to `last` (1-based, inclusive). Return null if blank."""
    return trimmed(substring(line, first, last - first + 1))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        substring(field, 2, length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    return when(
        field.startswith(QUOTE) & field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)

"""Reference SQL that specifies the expected query results.

Most queries have a `.sql` file of the same name next to them. It defines the result over the input tables in
DuckDB's dialect, favoring simplicity over scalability, and the tests compare the query's output against it.
`{{ name }}` in a file includes the statement from `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load the named SQL statement from this package or `extra_folders` and expand its includes."""
    raw_sql = _find_sql_files(PACKAGE_FOLDER, *extra_folders)[name].read_text(
        encoding="utf-8"
    )
    statement = re.sub(r"(?m)^--.*\n", "", raw_sql).strip()
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: f"({load_sql(match[1], *extra_folders)})",
        statement,
    )


def has_sql(name: str) -> bool:
    """Return whether this package has reference SQL for the named query."""
    return name in _find_sql_files(PACKAGE_FOLDER)


@cache
def _find_sql_files(*folders: Path) -> dict[str, Path]:
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}

"""Reject tables for rows quarantined during a load, each with a `reason` column.

Each table's upsert key matches the load granularity of its source, so reloading does not duplicate rejected rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from lastro.schemas.feeds import (
    BRANCHES,
    DATE_COLUMN,
    HEAD_OFFICE_COLUMNS,
    REGISTRY,
    RESPONSES,
)
from lastro.schemas.spec import TableSpec, string_columns
from lastro.schemas.star import ADDRESS_HISTORY
from lastro.schemas.statements import REPORT_KEY, REPORTS, STATEMENTS


def _reject_table_spec(name: str, types: Mapping[str, str], *key: str) -> TableSpec:
    return TableSpec(f"rejected_{name}", {**types, "reason": "string"}, key=key)


REJECTED_RESPONSES = _reject_table_spec("replies", RESPONSES.types, "response_id")
REJECTED_REQUESTS = _reject_table_spec(
    "requests", RESPONSES.types_without("body"), "response_id"
)
REJECTED_HEAD_OFFICES = _reject_table_spec(
    "head_offices",
    {**string_columns(["source", *HEAD_OFFICE_COLUMNS]), DATE_COLUMN: "timestamp_ntz"},
    "source",
    DATE_COLUMN,
)
REJECTED_BRANCHES = _reject_table_spec("branches", BRANCHES.table.types, DATE_COLUMN)
REJECTED_REGISTRY = _reject_table_spec("registry", REGISTRY.table.types, DATE_COLUMN)
REJECTED_RECORDS = _reject_table_spec(
    "snapshot_records", {"response_id": "bigint", **REGISTRY.table.types}, "response_id"
)
REJECTED_STATEMENTS = _reject_table_spec("statements", STATEMENTS.types, DATE_COLUMN)
REJECTED_REPORT_LINES = _reject_table_spec("report_lines", REPORTS.types, *REPORT_KEY)
REJECTED_VERSIONS = _reject_table_spec(
    "inherited_addresses", ADDRESS_HISTORY.table.types
)
REJECTED_ARCHIVES = _reject_table_spec(
    "archives", {"archive_id": "bigint", "folder": "string", "file_name": "string"}
)

REJECT_TABLES = (
    REJECTED_RESPONSES,
    REJECTED_REQUESTS,
    REJECTED_HEAD_OFFICES,
    REJECTED_BRANCHES,
    REJECTED_REGISTRY,
    REJECTED_RECORDS,
    REJECTED_STATEMENTS,
    REJECTED_REPORT_LINES,
    REJECTED_VERSIONS,
    REJECTED_ARCHIVES,
)

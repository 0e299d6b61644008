"""Table compaction that keeps warehouse reads fast after many daily loads."""

from __future__ import annotations

from lastro.plans.addresses.daily_run import PENDING_DAYS
from lastro.plans.ingest.backfill import BACKFILLED_RESPONSES
from lastro.plans.ingest.staging import HEAD_OFFICES, compact_branches
from lastro.plans.star.build import get_current_star
from lastro.plans.star.updates import MERGED_REPORTS
from lastro.plans.statements.cleaning import CLEAN_STATEMENTS
from lastro.schemas.feeds import (
    REGISTRY_BACKFILL,
    BRANCHES,
    HEAD_OFFICE_FEEDS,
    REGISTRY,
)
from lastro.schemas.rejects import REJECT_TABLES
from lastro.schemas.star import (
    ADDRESS_HISTORY,
    COMPANY_GROUPS,
    COMPANY_HISTORY,
    LOAD_LOG,
    STAR_TABLES,
)
from lastro.schemas.statements import REPORTS
from lastro.sinks.id_series import IdSequence
from lastro.streaming.feeds import REGISTRY_STATE, WEEKLY_PARTS, WEEKLY_VOLUME
from lastro.streaming.files import (
    COMPLETED_DELIVERIES,
    PASSAGES,
    PERIOD_TOTALS,
    REPORT_TOTALS,
    PENDING_FILES,
)
from lastro.warehouse import Warehouse

# All tables that accumulate commits from loads or micro-batches, except the raw responses, which are never rewritten.
COMPACTABLE_TABLES = (
    *(feed.table for feed in (*HEAD_OFFICE_FEEDS, REGISTRY)),
    *(REGISTRY_BACKFILL, HEAD_OFFICES, REPORTS, CLEAN_STATEMENTS),
    *(LOAD_LOG, PENDING_DAYS, BACKFILLED_RESPONSES, MERGED_REPORTS),
    *(
        REGISTRY_STATE,
        WEEKLY_VOLUME,
        WEEKLY_PARTS,
        REPORT_TOTALS,
        PERIOD_TOTALS,
        PENDING_FILES,
        PASSAGES,
        COMPLETED_DELIVERIES,
    ),
    *(
        *STAR_TABLES,
        COMPANY_GROUPS,
        ADDRESS_HISTORY.stored_observations,
        COMPANY_HISTORY.stored_observations,
    ),
    *REJECT_TABLES,
)


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact each table with multiple commits into a single commit, and deduplicate branch records.

    Returns the superseded directories, which new readers will not open. Must not run concurrently with a load or stream.
    """
    warehouses = {
        wh.root: wh for wh in (warehouse, get_current_star(warehouse))
    }.values()
    tables = [wh.table(spec) for wh in warehouses for spec in COMPACTABLE_TABLES]
    for table in tables:
        table.compact()
    branches_table = warehouse.table(BRANCHES.table)
    if branches_table.exists():
        compact_branches(warehouse)
    id_sequence_tables = [
        IdSequence(wh.table(spec)).noted for wh in warehouses for spec in STAR_TABLES
    ]
    return [
        folder
        for table in (*tables, *id_sequence_tables, branches_table)
        for folder in table.superseded()
    ]

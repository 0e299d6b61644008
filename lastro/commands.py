"""CLI commands. Each command takes the Spark session first, and its other parameters become command-line options.

Every load is safe to rerun after an interruption, so a scheduler only needs to call it and retry on failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lastro.functions.dates import in_date_range
from lastro.plans.addresses.daily_run import run_daily_load
from lastro.plans.addresses.database_run import run_in_database
from lastro.plans.addresses.dimension import (
    load_addresses,
    load_new_addresses,
    refresh_current_addresses,
)
from lastro.plans.addresses.takeover import migrate_address_dimension
from lastro.plans.audits.reconciliation import write_reconciliation
from lastro.plans.companies.dimension import (
    load_companies,
    load_new_companies,
    merge_snapshots,
)
from lastro.plans.ingest.backfill import SNAPSHOTS, backfill, land_snapshots
from lastro.plans.ingest.bronze import collect_feeds, read_responses
from lastro.plans.ingest.feeds import ingest_daily
from lastro.plans.ingest.staging import load_head_offices
from lastro.plans.star.build import (
    build_star,
    copy_star_to_database,
    get_current_star,
    load_star,
    refresh_company_groups,
)
from lastro.plans.star.reports import build_star_report
from lastro.plans.star.updates import repair_star, run_quarterly_load
from lastro.plans.statements.cleaning import (
    export_sorted_statements,
    load_clean_statements,
)
from lastro.plans.statements.loading import load_export_folder, load_report_folder
from lastro.plans.tolls.consolidation import read_archive_lines, consolidate_folder
from lastro.plans.tolls.extracts import extract_folder
from lastro.queries import discover_queries, parse_parameters
from lastro.schemas.feeds import BRANCHES, FEEDS, FEEDS_BY_NAME, REGISTRY, RESPONSES
from lastro.schemas.inputs import INPUT_TABLES, STAGED_TABLES
from lastro.schemas.rejects import REJECT_TABLES
from lastro.schemas.star import ADDRESS_HISTORY, COMPANY_GROUPS, LOAD_LOG, STAR_TABLES
from lastro.schemas.statements import STATEMENT_FILES
from lastro.schemas.tolls import DELIVERY_FILES, TOLL_FILES
from lastro.sources.database import URL_ENV_VAR, Database
from lastro.sources.odata import ODataSource, record_responses
from lastro.sources.tables import (
    create_views,
    read_head_offices,
    read_registry,
    read_statements,
    read_table,
    stream_head_offices,
    stream_table,
)
from lastro.streaming.feeds import (
    start_address_history,
    start_feed_ingest,
    start_registry_state,
    start_weekly_volume,
)
from lastro.streaming.files import (
    start_statement_reports,
    start_toll_deliveries,
    get_pending_deliveries,
)
from lastro.upkeep import compact_warehouse
from lastro.warehouse import Warehouse

Command = Callable[..., DataFrame | None]
COMMANDS: dict[str, Command] = {}

# Each stream's start function and source table; None means the union of the four head-office tables.
STREAMS = {
    "feeds": (start_feed_ingest, RESPONSES),
    "addresses": (start_address_history, None),
    "weekly-volume": (start_weekly_volume, None),
    "registry": (start_registry_state, REGISTRY.table),
    "reports": (start_statement_reports, STATEMENT_FILES),
    "tolls": (start_toll_deliveries, TOLL_FILES),
}


def command(function: Command) -> Command:
    """Register the function as a CLI command, replacing underscores in its name with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def collect(
    spark: SparkSession,
    base: str,
    warehouse: Warehouse,
    feeds: Sequence[str] = (),
    as_of: Sequence[date] = (),
    row_cap: int | None = None,
) -> DataFrame:
    """Fetch feeds from the API, land the raw responses, and report which ones can be loaded."""
    entity_sets = [FEEDS_BY_NAME[name].entity_set for name in feeds]
    return collect_feeds(ODataSource(base, entity_sets, as_of, row_cap), warehouse)


@command
def scan(
    spark: SparkSession,
    feed: str,
    base: str,
    as_of: Sequence[date] = (),
    row_cap: int | None = None,
) -> DataFrame:
    """Read a feed's records with all their fields, without persisting anything."""
    return ODataSource(base, as_of_dates=as_of, row_cap=row_cap).records(
        spark, FEEDS_BY_NAME[feed]
    )


@command
def ingest(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    feeds: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Append new records to staging from the responses fetched in the given date range."""
    responses_df = read_responses(spark, data, first_day, last_day)
    ingest_daily(
        responses_df,
        [feed for feed in FEEDS if not feeds or feed.name in feeds],
        warehouse,
    )


@command
def backfill_registry(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
) -> None:
    """Backfill registry snapshots for a date range, skipping dates that are already loaded."""
    land_snapshots(read_table(spark, data, RESPONSES), warehouse)
    backfill(warehouse.table(SNAPSHOTS).read(), warehouse, first_day, last_day)


@command
def load_reports(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Load the quarterly statement reports from a folder; newer downloads replace older ones."""
    load_report_folder(folder, warehouse)


@command
def load_exports(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Append the statement exports (files with a header row) from a folder."""
    load_export_folder(folder, warehouse)


@command
def adopt(
    spark: SparkSession, data: str, warehouse: Warehouse, tables: Sequence[str] = ()
) -> None:
    """Bootstrap the warehouse from existing staging and statement tables, or an address dimension and its load log."""
    warehouse.adopt(
        data, *(spec for spec in STAGED_TABLES if not tables or spec.name in tables)
    )
    if ADDRESS_HISTORY.table.name in tables:
        migrate_address_dimension(
            read_table(spark, data, ADDRESS_HISTORY.table),
            read_table(spark, data, LOAD_LOG),
            warehouse,
        )


@command
def integrate(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Combine the four head-office feeds into one normalized table, overwriting the given date range."""
    load_head_offices(
        read_head_offices(spark, data).filter(
            in_date_range("data", first_day, last_day)
        ),
        warehouse,
    )


@command
def clean_statements(spark: SparkSession, data: str, warehouse: Warehouse) -> None:
    """Deduplicate statements to one per institution and period, and write the result."""
    load_clean_statements(read_statements(spark, data), warehouse)


@command
def addresses(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    branches: bool = False,
    full: bool = False,
) -> None:
    """Update the address history and refresh the current addresses table."""
    load_fn = load_addresses if full else load_new_addresses
    load_fn(
        read_head_offices(spark, data),
        warehouse,
        read_table(spark, data, BRANCHES.table) if branches else None,
    )
    refresh_current_addresses(warehouse.addresses.read(), warehouse)


@command
def daily(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Ingest the four head-office feeds, then load their addresses if all four returned a response."""
    run_daily_load(read_responses(spark, data, first_day, last_day), warehouse)


@command
def daily_in_database(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Load the head-office feeds and their addresses into the configured database. Rejects go to the warehouse."""
    run_in_database(
        read_responses(spark, data, first_day, last_day),
        _get_configured_database(),
        warehouse,
    )


@command
def companies(
    spark: SparkSession, data: str, warehouse: Warehouse, full: bool = False
) -> None:
    """Update the company history from the staged registry."""
    load_fn = load_companies if full else load_new_companies
    load_fn(read_registry(spark, data), warehouse)


@command
def merge_companies(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Merge registry snapshots fetched in the date range, including late-arriving ones, into the company history."""
    merge_snapshots(read_responses(spark, data, first_day, last_day), warehouse)


@command
def reconcile(spark: SparkSession, data: str, warehouse: Warehouse) -> DataFrame:
    """Record whether each institution-month is in the registry, the statements or both, and return the counts."""
    reconciliation_df = write_reconciliation(
        read_registry(spark, data), read_statements(spark, data), warehouse
    )
    return reconciliation_df.groupBy("presence").count()


@command
def build(
    spark: SparkSession, data: str, warehouse: Warehouse, label: str
) -> DataFrame:
    """Build, validate and publish the full star schema. Rerun with the same label to resume an interrupted build."""
    return build_star(data, warehouse, label)


@command
def update_star(spark: SparkSession, data: str, warehouse: Warehouse) -> None:
    """Update the current star schema in place, one table at a time, preserving its surrogate keys."""
    star = get_current_star(warehouse)
    load_star(data, star)
    refresh_company_groups(data, star)


@command
def quarterly(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Load quarterly reports from a folder and merge them into the current star schema, preserving surrogate keys."""
    run_quarterly_load(folder, warehouse)


@command
def relink_facts(
    spark: SparkSession,
    data: str,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Merge late-arriving registry snapshots into the current star schema and relink facts to the valid versions."""
    repair_star(read_responses(spark, data, first_day, last_day), warehouse)


@command
def report(
    spark: SparkSession, warehouse: Warehouse, by: Sequence[str] = ()
) -> DataFrame:
    """Report revenue and profit from the star schema, grouped by period and the given attributes."""
    return build_star_report(get_current_star(warehouse), by).orderBy(desc("date"), *by)


@command
def export_star(spark: SparkSession, warehouse: Warehouse) -> None:
    """Overwrite the four star schema tables in the configured database."""
    copy_star_to_database(get_current_star(warehouse), _get_configured_database())


@command
def export_replies(
    spark: SparkSession,
    data: str,
    folder: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Export each response fetched in the given date range as a JSON file that `collect` can replay."""
    record_responses(read_responses(spark, data, first_day, last_day), folder)


@command
def export_statements(spark: SparkSession, data: str, warehouse: Warehouse) -> None:
    """Export all dated statements as globally sorted CSV files."""
    export_sorted_statements(read_statements(spark, data), warehouse)


@command
def tolls(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Unpack the toll archives in a folder and write their extracts and passages as CSV."""
    consolidate_folder(folder, warehouse)


@command
def toll_extracts(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Write typed vehicle, plaza and payment extracts as CSV from the unpacked deliveries in a folder."""
    for kind in DELIVERY_FILES:
        extract_folder(folder, warehouse, kind)


@command
def toll_lines(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """List every line of every file in a folder's toll archives."""
    return read_archive_lines(folder, warehouse)


@command
def tolls_waiting(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List the toll stream's pending deliveries and their missing files."""
    return get_pending_deliveries(warehouse)


@command
def stream(
    spark: SparkSession,
    load: str,
    data: str,
    warehouse: Warehouse,
    every: str | None = None,
    files: int | None = None,
) -> None:
    """Run a load as a streaming query, resuming from its last checkpoint."""
    start_query, spec = STREAMS[load]
    stream_df = (
        stream_table(spark, data, spec, files)
        if spec
        else stream_head_offices(spark, data, files)
    )
    start_query(stream_df, warehouse, every).awaitTermination()


@command
def compact(spark: SparkSession, warehouse: Warehouse) -> None:
    """Compact tables fragmented by many small loads, and list the folders that can then be expired."""
    for folder in compact_warehouse(warehouse):
        print(folder)


@command
def query(
    spark: SparkSession, name: str, data: str, params: Sequence[str] = ()
) -> DataFrame:
    """Run a named query."""
    query_fn = discover_queries()[name]
    return query_fn(spark, data, **parse_parameters(query_fn, params))


@command
def sql(spark: SparkSession, statement: str, data: str) -> DataFrame:
    """Run Spark SQL on a folder's input, reject and star schema tables, each registered as a view of the same name."""
    create_views(spark, data, (*INPUT_TABLES, *REJECT_TABLES))
    create_views(
        spark,
        get_current_star(Warehouse(spark, data)).root,
        (*STAR_TABLES, COMPANY_GROUPS),
    )
    return spark.sql(statement)


def _get_configured_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"Set {URL_ENV_VAR} to the database's JDBC address.")
    return database

"""Initial and incremental loads of the SCD Type 2 address dimension, and the tables derived from it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    trim,
    when,
    zeroifnull,
)

from lastro.functions.columns import record
from lastro.functions.dates import (
    date_literal,
    end_of_day,
    in_date_range,
    date_string_on_or_after,
)
from lastro.functions.text import digits_to_int, is_filled
from lastro.operators.cleaning import standardize_addresses
from lastro.operators.combine import union_all
from lastro.operators.dedup import max_row_per_key
from lastro.operators.history import (
    END,
    START_DATE_COLUMN,
    build_versions,
    label_actions,
    get_current_versions,
)
from lastro.operators.quality import ValidationResult, validate_rows
from lastro.plans.ingest.staging import screen_branches
from lastro.runtime import run_concurrently
from lastro.schemas.feeds import BRANCHES
from lastro.schemas.rejects import REJECTED_BRANCHES, REJECTED_HEAD_OFFICES
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import ADDRESS_HISTORY, LOAD_LOG
from lastro.sinks.load_log import BRANCH_LOAD, HEAD_OFFICE_LOAD, get_watermark
from lastro.sources.tables import read_head_offices, read_table
from lastro.warehouse import Warehouse

HEAD_OFFICE, BRANCH = "SEDE", "AGENCIA"
LOADS = {HEAD_OFFICE: HEAD_OFFICE_LOAD, BRANCH: BRANCH_LOAD}

CURRENT_ADDRESSES = TableSpec(
    "current_addresses",
    {
        column: ADDRESS_HISTORY.table.types[column]
        for column in ("cnpj", START_DATE_COLUMN, *ADDRESS_HISTORY.attributes)
    },
)

# For a dimension migrated from a legacy tool: the last date that tool loaded, per address type.
INHERITED_WATERMARKS = TableSpec(
    f"{ADDRESS_HISTORY.table.name}_inherited",
    {"address_type": "string", "through": "date"},
)


def screen_head_offices(head_offices: DataFrame) -> ValidationResult:
    """Validate head-office rows, rejecting those without a tax root or a load timestamp."""
    return validate_rows(
        head_offices,
        {"no tax root": is_filled("cnpj"), "no load time": col("data").isNotNull()},
    )


def head_office_observations(head_offices: DataFrame) -> DataFrame:
    """Convert valid head-office rows to standardised observations. Within a day, the latest load takes precedence."""
    valid_df = screen_head_offices(head_offices).accepted
    observation_columns = {
        "address_type": lit(HEAD_OFFICE),
        "branch_code": lit(None),
        "day": col("data").cast("date"),
        "precedence": col("data"),
    }
    return ADDRESS_HISTORY.observations.conform(
        standardize_addresses(valid_df).withColumns(observation_columns)
    )


def branch_observations(branches: DataFrame) -> DataFrame:
    """Convert valid branch rows to standardised observations. A numeric `numero` overrides the parsed street number."""
    valid_df = screen_branches(branches).accepted
    observation_columns = {
        "address_type": lit(BRANCH),
        "branch_code": col("sequencial_cnpj"),
        "precedence": lit(None),
        "number": coalesce(digits_to_int(trim("numero")), "number"),
    }
    return ADDRESS_HISTORY.observations.conform(
        standardize_addresses(valid_df).withColumns(observation_columns)
    )


def build_head_office_history(head_offices: DataFrame) -> DataFrame:
    """Build head-office address versions without assigning surrogate keys or writing to the warehouse."""
    return build_versions(head_office_observations(head_offices), ADDRESS_HISTORY)


def merge_addresses(observations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Call `Dimension.merge`, skipping observations on or before the watermarks inherited from a legacy tool."""
    watermark_table = warehouse.table(INHERITED_WATERMARKS)
    for address_type, watermark in (
        watermark_table.read().take(len(LOADS)) if watermark_table.exists() else ()
    ):
        observations = observations.filter(
            (col("address_type") != address_type)
            | (col("day") > date_literal(watermark))
        )
    return warehouse.addresses.merge(observations)


def load_addresses(
    head_offices: DataFrame | None,
    warehouse: Warehouse,
    branches: DataFrame | None = None,
) -> None:
    """Merge staged head-office rows, branch rows or both into the dimension, then log each address type's watermark.

    The initial load uses the same merge.
    """
    sources = [
        (
            head_offices,
            head_office_observations,
            screen_head_offices,
            REJECTED_HEAD_OFFICES,
        ),
        (branches, branch_observations, screen_branches, REJECTED_BRANCHES),
    ]
    observations, reject_tasks = [], []
    for df, build_observations, validate, reject_spec in sources:
        if df is not None:
            observations.append(build_observations(df))
            reject_tasks.append(
                partial(warehouse.set_aside, reject_spec, validate(df).rejected, df)
            )
    batch, *_ = run_concurrently(
        warehouse.spark,
        partial(merge_addresses, union_all(observations), warehouse),
        *reject_tasks,
    )
    for address_type, day in (
        batch.groupBy("address_type").agg(F.max("day")).take(len(LOADS))
    ):
        warehouse.log.record(LOADS[address_type], day)


def load_new_addresses(
    head_offices: DataFrame | None,
    warehouse: Warehouse,
    branches: DataFrame | None = None,
) -> None:
    """Incrementally load staged rows dated on or after their watermark, or all rows if there is no watermark.

    The watermark date is reprocessed to pick up rows that arrived after it was logged.
    """
    if head_offices is not None:
        head_offices = head_offices.filter(
            in_date_range("data", first=warehouse.log.mark(HEAD_OFFICE_LOAD))
        )
    if branches is not None:
        branches = branches.filter(
            date_string_on_or_after("data", warehouse.log.mark(BRANCH_LOAD))
        )
    load_addresses(head_offices, warehouse, branches)


def preview_changes(versions: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview the effect of incoming head-office rows on each institution. All must be newer than the stored rows.

    `outcome` is `new`, `moved`, `confirmed` or, if the institution has no incoming rows, `silent`.
    """
    attributes = ADDRESS_HISTORY.attributes
    current_df = get_current_versions(versions).filter(
        col("address_type") == HEAD_OFFICE
    )
    stored_df = current_df.select(
        "cnpj",
        col(START_DATE_COLUMN).alias("open_since"),
        record(attributes).alias("address"),
    )
    daily_df = max_row_per_key(
        head_office_observations(incoming),
        ["cnpj", "day"],
        ["precedence", *attributes],
        count("*").alias("rows"),
    )
    change_date = when(record(attributes) != col("address"), col("day"))
    summary_df = (
        stored_df.join(daily_df, "cnpj", "full")
        .groupBy("cnpj", "open_since")
        .agg(
            zeroifnull(F.sum("rows")).alias("incoming_rows"),
            F.min("day").alias("first_incoming"),
            date_sub(F.min(change_date), 1).alias("closes_on"),
        )
    )
    outcome = (
        when(col("open_since").isNull(), "new")
        .when(col("incoming_rows") == 0, "silent")
        .when(col("closes_on").isNotNull(), "moved")
        .otherwise("confirmed")
    )
    return summary_df.withColumn("outcome", outcome)


def refresh_current_addresses(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the current-addresses table with the current head-office versions."""
    current_df = get_current_versions(versions).filter(
        col("address_type") == HEAD_OFFICE
    )
    return warehouse.table(CURRENT_ADDRESSES).replace(current_df)


def split_by_watermark(
    head_offices: DataFrame, watermark: date | None
) -> tuple[DataFrame, DataFrame]:
    """Split dated rows into loaded (through the watermark date) and pending. With no watermark, all rows are pending."""
    if watermark is None:
        return head_offices.filter(lit(False)), head_offices
    return head_offices.filter(
        col("data") <= end_of_day(watermark)
    ), head_offices.filter(col("data") > end_of_day(watermark))


def address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the head-office address history.

    One row per version. Institutions are keyed by their raw `cnpj` value across all four feeds.
    """
    warehouse = Warehouse.scratch(spark)
    load_addresses(read_head_offices(spark, data_dir), warehouse)
    return warehouse.addresses.read()


def address_dimension_with_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load head-office and branch addresses into a single dimension and return it.

    `address_type` distinguishes the two, and each `branch_code` of an institution is versioned separately.
    """
    warehouse = Warehouse.scratch(spark)
    load_addresses(
        read_head_offices(spark, data_dir),
        warehouse,
        read_table(spark, data_dir, BRANCHES.table),
    )
    return warehouse.addresses.read()


def address_dimension_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension up to the logged watermark, run the incremental load and label each version's action.

    `action` is `inserted`, `closed` or `kept`. Apart from surrogate keys, the versions match those of a full load.
    """
    head_offices = read_head_offices(spark, data_dir)
    warehouse = Warehouse.scratch(spark).adopt(data_dir, LOAD_LOG)
    loaded_df, _ = split_by_watermark(
        head_offices, warehouse.log.mark(HEAD_OFFICE_LOAD)
    )
    warehouse.addresses.merge(head_office_observations(loaded_df))
    before_df = warehouse.addresses.read()
    load_new_addresses(head_offices, warehouse)
    return label_actions(before_df, warehouse.addresses.read(), [END], revised="closed")


def branch_address_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension up to the branch watermark, load new branch rows and label each version's action.

    `action` is `inserted`, `closed` or `kept`. Head offices share the dimension and its ID sequence but are unchanged.
    """
    branches = read_table(spark, data_dir, BRANCHES.table)
    warehouse = Warehouse.scratch(spark).adopt(data_dir, LOAD_LOG)
    loaded_df = branch_observations(branches).filter(
        col("day") <= date_literal(warehouse.log.mark(BRANCH_LOAD))
    )
    warehouse.addresses.merge(
        head_office_observations(read_head_offices(spark, data_dir)).unionByName(
            loaded_df
        )
    )
    before_df = warehouse.addresses.read()
    load_new_addresses(None, warehouse, branches)
    return label_actions(before_df, warehouse.addresses.read(), [END], revised="closed")


def pending_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load, reporting whether rows after the watermark change each institution's address.

    Nothing is written, so a suspicious batch can be reviewed before it is loaded.
    """
    watermark = get_watermark(read_table(spark, data_dir, LOAD_LOG), HEAD_OFFICE_LOAD)
    loaded_df, pending_df = split_by_watermark(
        read_head_offices(spark, data_dir), watermark
    )
    return preview_changes(build_head_office_history(loaded_df), pending_df)


def current_addresses_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-addresses table up to the logged watermark, then fully refresh it from all staged rows.

    One row per institution, for consumers that do not need history.
    """
    head_offices = read_head_offices(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loaded_df, _ = split_by_watermark(
        head_offices,
        get_watermark(read_table(spark, data_dir, LOAD_LOG), HEAD_OFFICE_LOAD),
    )
    refresh_current_addresses(build_head_office_history(loaded_df), warehouse)
    return refresh_current_addresses(build_head_office_history(head_offices), warehouse)

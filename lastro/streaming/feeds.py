"""Streaming jobs over API responses and staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery

from lastro.functions.dates import date_literal, week_start
from lastro.functions.text import is_filled
from lastro.operators.combine import tagged_union
from lastro.operators.dedup import max_row_per_key
from lastro.plans.addresses.dimension import head_office_observations, merge_addresses
from lastro.plans.companies.registry import ENTITY_CODE, get_dated_entities
from lastro.plans.ingest.feeds import ingest_feeds
from lastro.schemas.feeds import FEEDS, REGISTRY, RESPONSES
from lastro.schemas.spec import TableSpec, string_columns
from lastro.sources.tables import read_table, stream_head_offices, stream_table
from lastro.streaming.runner import start_stream
from lastro.warehouse import Warehouse

ENTITY_ATTRIBUTES = (
    "cnpj_raiz",
    "nome_entidade",
    "nome_tipo_entidade",
    "descricao_situacao",
)
REGISTRY_STATE = TableSpec(
    "registry_state",
    {ENTITY_CODE: "string", "first_seen": "date", "last_seen": "date"}
    | string_columns(ENTITY_ATTRIBUTES)
    | {"observations": "bigint"},
    key=(ENTITY_CODE,),
)

WEEK_KEY = ("source", "week_start")
WEEKLY_VOLUME = TableSpec(
    "weekly_feed_volume",
    {
        "source": "string",
        "week_start": "date",
        "row_count": "bigint",
        "institutions": "bigint",
        "blank_addresses": "bigint",
        "last_load": "timestamp_ntz",
    },
    key=WEEK_KEY,
)
# Partial aggregates per batch, week and institution, which allow an exact distinct count of institutions per week.
WEEKLY_PARTS = TableSpec(
    "weekly_feed_volume_parts",
    {"cnpj": "string", **WEEKLY_VOLUME.types_without("institutions")},
    sort_by=("week_start",),
)


def start_feed_ingest(
    replies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of API responses into all six staging tables, inserting each new record once."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_feeds(batch_df, FEEDS, warehouse)

    return start_stream(replies, warehouse, "feed_ingest", process_batch, every)


def start_address_history(
    head_offices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of head-office rows into the address dimension, placing late rows in history by event time."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_addresses(batch_df, warehouse)

    return start_stream(
        head_office_observations(head_offices),
        warehouse,
        "address_history",
        process_batch,
        every,
    )


def start_registry_state(
    registry: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest row per entity in Spark's state store and upsert the changed rows in each batch."""
    latest_df = max_row_per_key(
        get_dated_entities(registry).withColumnRenamed("day", "last_seen"),
        [ENTITY_CODE],
        ["last_seen", *ENTITY_ATTRIBUTES],
        F.min("last_seen").alias("first_seen"),
        count("*").alias("observations"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(REGISTRY_STATE).upsert(batch_df)

    return start_stream(
        latest_df,
        warehouse,
        REGISTRY_STATE.name,
        process_batch,
        every,
        output_mode="update",
    )


def start_weekly_volume(
    head_offices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly metrics per feed. Each batch recomputes every week it has rows for, however old."""
    partials_table = warehouse.table(WEEKLY_PARTS)
    weekly_table = warehouse.table(WEEKLY_VOLUME)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_institution_df = batch_df.groupBy(
            *WEEK_KEY, when(is_filled("cnpj"), col("cnpj")).alias("cnpj")
        ).agg(
            count("*").alias("row_count"),
            count_if(~is_filled("endereco")).alias("blank_addresses"),
            F.max("data").alias("last_load"),
        )
        appended_df = partials_table.append_once(per_institution_df, batch_id)
        earliest_week = appended_df.agg(F.min("week_start")).first()[0]
        recent_df = partials_table.read().filter(
            col("week_start") >= date_literal(earliest_week)
        )
        affected_weeks_df = broadcast(
            appended_df.select(*WEEK_KEY).distinct()
        )  # At most four rows per calendar week.
        weekly_table.upsert(
            recent_df.join(affected_weeks_df, list(WEEK_KEY), "left_semi")
            .groupBy(*WEEK_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                count_distinct("cnpj").alias("institutions"),
                F.sum("blank_addresses").alias("blank_addresses"),
                F.max("last_load").alias("last_load"),
            )
        )

    dated_df = head_offices.filter("data IS NOT NULL").withColumn(
        "week_start", week_start("data")
    )
    return start_stream(
        dated_df.select(*WEEK_KEY, "cnpj", "endereco", "data"),
        warehouse,
        weekly_table.spec.name,
        process_batch,
        every,
    )


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses and return the added and stored row counts per staging table and institution."""
    warehouse = Warehouse.scratch(spark).adopt(
        data_dir, *(feed.table for feed in FEEDS)
    )
    start_feed_ingest(
        stream_table(spark, data_dir, RESPONSES), warehouse
    ).awaitTermination()
    return compute_staging_growth(data_dir, warehouse)


def compute_staging_growth(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Return row counts for the institutions that have more staged rows in the warehouse than in `data_dir`."""
    spark = warehouse.spark
    snapshots_df = tagged_union(
        {
            "before": _read_staged_roots(spark, data_dir),
            "after": _read_staged_roots(spark, warehouse.root),
        }
    )
    count_before, count_after = (
        count_if(col("source") == snapshot) for snapshot in ("before", "after")
    )
    counts_df = snapshots_df.groupBy("target", "cnpj").agg(
        (count_after - count_before).alias("added_rows"),
        count_after.alias("stored_rows"),
    )
    return counts_df.filter("added_rows > 0")


def stream_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the head-office tables into the address dimension and return it.

    Apart from ids, the result matches a batch load regardless of arrival order.
    """
    warehouse = Warehouse.scratch(spark)
    start_address_history(
        stream_head_offices(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.addresses.read()


def stream_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registry and return each supervised entity's latest record, first and last dates, and row count.

    Records are ordered by event date, so a late arrival never overwrites a newer record.
    """
    warehouse = Warehouse.scratch(spark)
    start_registry_state(
        stream_table(spark, data_dir, REGISTRY.table), warehouse
    ).awaitTermination()
    return warehouse.table(REGISTRY_STATE).read()


def stream_weekly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the head-office tables and count rows, institutions and missing addresses per feed and week.

    Use this to detect a feed that drops in volume or stops sending addresses. Weeks start on Monday.
    """
    warehouse = Warehouse.scratch(spark)
    start_weekly_volume(
        stream_head_offices(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(WEEKLY_VOLUME).read()


def _read_staged_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    roots_by_feed = {
        feed.name: read_table(spark, data_dir, feed.table).select(
            col(feed.root_column).alias("cnpj")
        )
        for feed in FEEDS
    }
    return tagged_union(roots_by_feed, "target")

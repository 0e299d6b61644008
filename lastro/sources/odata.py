"""Read the OData API, either live on the executors or by replaying recorded responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    least,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from lastro.functions.dates import date_literal, parse_day
from lastro.operators.combine import union_all
from lastro.runtime import materialize
from lastro.schemas.feeds import FEEDS, RESPONSES, Feed
from lastro.sinks.files import land_files
from lastro.sources.files import decode_utf8, read_files
from lastro.sources.http import fetch_urls
from lastro.sources.replies import (
    CAPPED,
    HTTP_ERROR,
    HTTP_OK,
    MALFORMED,
    assess_replies,
    feed_records,
    replies_of,
    reply_records,
)
from lastro.sources.tables import exists_in_folder, read_table

logger = logging.getLogger(__name__)

WITHIN_CAP_CONDITION = "row_cap IS NULL OR position <= row_cap"
REQUEST_DDL = "entity_set string, as_of_date date, row_cap int, page bigint, url string"

# Responses are recorded as `<entity set>/<as-of date or "current">[_top<row cap>][_http<status>].json`.
RECORDED_NAME_PATTERN = r"\A([^_]*)(?:_top(-?[0-9]+))?(?:_http(-?[0-9]+))?\.json\z"


@dataclass(frozen=True)
class ODataSource:
    """A source for the OData entity sets under one base URL or directory.

    `base` is either the API's `http(s)` base URL or a directory of recorded responses, stored as a
    `feed_responses` table or as JSON files. `entity_sets` and `as_of_dates` filter what is read. The default is
    all six entity sets, for every recorded date or, for live reads, today's snapshot. `row_cap` limits the records
    per entity set and date, in addition to any cap on the recorded request; with neither, all records are read.
    Live reads request `page_size` records per page.
    """

    base: str
    entity_sets: Sequence[str] = ()
    as_of_dates: Sequence[date] = ()
    row_cap: int | None = None
    page_size: int = 10_000
    timeout_seconds: float = 120

    def __post_init__(self) -> None:
        unknown = set(self.entity_sets) - {feed.entity_set for feed in FEEDS}
        if unknown:
            raise ValueError(f"Unknown entity sets: {sorted(unknown)}")
        if self.page_size < 1:
            raise ValueError("A page must hold at least one record.")

    @property
    def feeds(self) -> list[Feed]:
        return [
            feed
            for feed in FEEDS
            if not self.entity_sets or feed.entity_set in self.entity_sets
        ]

    def replies(self, spark: SparkSession) -> DataFrame:
        """Return one row per request with its raw response, including failed requests."""
        if self.base.startswith(("http://", "https://")):
            return self.fetch(spark)
        has_table = exists_in_folder(spark, self.base, RESPONSES)
        recorded_df = (
            replies_of(read_table(spark, self.base, RESPONSES), *self.feeds)
            if has_table
            else self._json_files(spark)
        )
        if self.as_of_dates:
            recorded_df = recorded_df.filter(
                col("as_of_date").isin([date_literal(day) for day in self.as_of_dates])
            )
        return recorded_df.withColumn("row_cap", least("row_cap", lit(self.row_cap)))

    def records(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return a feed's records with all fields. Log a warning if any response failed or reached its row cap."""
        responses_df = replace(self, entity_sets=[feed.entity_set]).replies(spark)
        for reason, count in (
            find_incomplete_responses(responses_df).groupBy("reason").count().collect()
        ):
            logger.warning(
                "Records of %s may be missing: %d replies are %s",
                feed.entity_set,
                count,
                reason,
            )
        return feed_records(responses_df, feed).filter(WITHIN_CAP_CONDITION)

    def fetch(self, spark: SparkSession) -> DataFrame:
        """Paginate each entity set and date until a page is partial or fails. Return one response row per page.

        The total record count is unknown, so each round doubles the number of pages fetched in parallel.
        """
        response_dfs, pages, pending = [], range(1), None
        while pending is None or pending:
            responses_df = fetch_responses(
                self.requests(spark, pages, pending), self.timeout_seconds
            )
            assessed_df = assess_replies(responses_df)
            response_dfs.append(assessed_df.filter("page = 0 OR NOT records <=> 0"))
            full_page_counts = (
                assessed_df.filter(col("records") == self.page_size)
                .groupBy("entity_set", "as_of_date")
                .count()
            )
            pending = {
                (name, day)
                for name, day, count in full_page_counts.collect()
                if count == len(pages)
            }
            pages = range(pages.stop, 2 * pages.stop + 1)
        return RESPONSES.conform(union_all(response_dfs))

    def requests(
        self,
        spark: SparkSession,
        pages: range = range(1),
        include: set[tuple] | None = None,
    ) -> DataFrame:
        """Build one request `url` per page, entity set and, for snapshot feeds, date.

        `include` limits the requests to the given (entity set, date) pairs. Each page's `row_cap` is the cap
        remaining at that page's offset.
        """
        days = self.as_of_dates or [datetime.now(UTC).date()]
        targets = include or [
            (feed.entity_set, day)
            for feed in self.feeds
            for day in (days if feed.dated_requests else [None])
        ]
        feeds_by_name = {feed.entity_set: feed for feed in self.feeds}
        requests = []
        for page in pages:
            skip = page * self.page_size
            remaining = None if self.row_cap is None else self.row_cap - skip
            top = (
                self.page_size if remaining is None else min(remaining, self.page_size)
            )
            if top > 0 or page == 0:
                requests += [
                    (
                        name,
                        day,
                        remaining,
                        page,
                        build_request_url(
                            self.base, feeds_by_name[name], day, top, skip
                        ),
                    )
                    for name, day in targets
                ]
        return spark.createDataFrame(requests, REQUEST_DDL)

    def _json_files(self, spark: SparkSession) -> DataFrame:
        day, row_cap, status = (
            regexp_extract("file_name", RECORDED_NAME_PATTERN, group)
            for group in (1, 2, 3)
        )
        date_glob = (
            "{" + ",".join(map(date.isoformat, self.as_of_dates)) + "}"
            if self.as_of_dates
            else ""
        )
        files_df = read_files(
            spark,
            self.base,
            f"{date_glob}*.json",
            folders=[feed.entity_set for feed in self.feeds],
        )
        return files_df.select(
            col("file_id").alias("response_id"),
            col("folder").alias("entity_set"),
            parse_day(day).alias("as_of_date"),
            row_cap.try_cast("int").alias("row_cap"),
            col("arrived_at").alias("fetched_at"),
            coalesce(status.try_cast("int"), lit(HTTP_OK)).alias("http_status"),
            decode_utf8("content").alias("body"),
        )


def extract_institutions_within_cap(responses_df: DataFrame) -> DataFrame:
    """Extract the CNPJ root and name of each record within the row cap, in one pass and one schema for all feeds."""
    source_fields = {
        "cnpj": {feed.entity_set: feed.fields[feed.root_column] for feed in FEEDS},
        "name": {feed.entity_set: feed.fields[feed.name_column] for feed in FEEDS},
    }
    records_df = reply_records(
        replies_of(responses_df, *FEEDS),
        {key: key for mapping in source_fields.values() for key in mapping.values()},
    )
    output_columns = (
        coalesce(
            *(
                when(col("entity_set") == name, col(key))
                for name, key in mapping.items()
            )
        ).alias(column)
        for column, mapping in source_fields.items()
    )
    return records_df.filter(WITHIN_CAP_CONDITION).select(
        "response_id", "position", "entity_set", "as_of_date", *output_columns
    )


def find_incomplete_responses(responses_df: DataFrame) -> DataFrame:
    """Return the requests to retry, with a `reason`: those that failed or whose response reached its row cap."""
    assessed_df = assess_replies(responses_df).withColumnRenamed("verdict", "reason")
    return assessed_df.filter(col("reason").isin(HTTP_ERROR, MALFORMED, CAPPED)).drop(
        "body"
    )


def build_request_url(
    base_url: str, feed: Feed, as_of: date | None, top: int, skip: int = 0
) -> str:
    """Build the URL for one request. The API expects snapshot dates as MM-DD-YYYY."""
    query_prefix = (
        f"(dataBase=@dataBase)?@dataBase='{as_of:%m-%d-%Y}'&" if as_of else "?"
    )
    pagination = f"$top={top}&$skip={skip}" if skip else f"$top={top}"
    return f"{base_url.rstrip('/')}/{feed.service}/odata/{feed.entity_set}{query_prefix}{pagination}&$format=json"


def fetch_responses(requests_df: DataFrame, timeout_seconds: float) -> DataFrame:
    """Execute the requests and checkpoint the responses, since refetching could return different results."""
    return materialize(
        fetch_urls(requests_df, timeout_seconds).withColumn(
            "response_id", xxhash64("url", "fetched_at")
        )
    )


def record_responses(responses_df: DataFrame, output_dir: str) -> None:
    """Write each response to its own JSON file, in the layout that `ODataSource` replays."""
    day = coalesce(col("as_of_date").cast("string"), lit("current"))
    cap_suffix = coalesce(concat(lit("_top"), "row_cap"), lit(""))
    files_df = responses_df.select(
        col("response_id").alias("file_id"),
        col("entity_set").alias("folder"),
        format_string("%s%s_http%d.json", day, cap_suffix, "http_status").alias(
            "file_name"
        ),
        col("fetched_at").alias("arrived_at"),
        col("body").alias("content"),
    )
    land_files(files_df, output_dir)

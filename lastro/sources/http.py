"""Fetch URLs in parallel on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel status for a request that received no HTTP response.
NO_RESPONSE_STATUS = 0


def fetch_urls(requests_df: DataFrame, timeout_seconds: float) -> DataFrame:
    """Fetch each row's `url`, adding `fetched_at` (UTC), `http_status` and `body`. Failures are returned as rows."""
    input_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in requests_df.dtypes)
    schema = f"{input_ddl}, fetched_at timestamp_ntz, http_status int, body string"
    return requests_df.mapInArrow(
        partial(_fetch_batches, timeout_seconds=timeout_seconds), schema
    )


def fetch(url: str, timeout_seconds: float) -> tuple[int, str | None]:
    """Fetch a URL and return the status code and response body."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status or HTTPStatus.OK.value, response.read().decode(
                "utf-8", "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], timeout_seconds: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, url in enumerate(batch["url"].to_pylist()):
            status, body = fetch(url, timeout_seconds)
            yield (
                batch.slice(index, 1)
                .append_column(
                    "fetched_at",
                    pa.array(
                        [datetime.now(UTC).replace(tzinfo=None)], pa.timestamp("us")
                    ),
                )
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )

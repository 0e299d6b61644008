"""Helpers for comparing results with expected output and checking physical plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from lastro.runtime import run_concurrently

# Map DuckDB type names to their Spark equivalents where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Disable partition coalescing and automatic broadcast joins so small data is shuffled and joined like large data.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Operators that must not appear in any plan: row-at-a-time Python UDFs, and Cartesian or nested loop joins.
FORBIDDEN_OPERATORS = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    inputs: Iterable[str | None],
) -> dict:
    """Apply a column function to each input string and return a mapping of input to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(inputs), pa.string())}))
    return dict(df.select("text", column_fn("text")).collect())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return in_order(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def in_order(rows) -> list[tuple]:
    """Sort tuples with nulls first. Floats are excluded from the sort key because they may differ slightly."""
    return sorted(
        rows,
        key=lambda row: [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ],
    )


def run_sql(sql: str, data_dir: Path) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return the schema and sorted rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in result.types)
        ]
        return list(zip(result.columns, types, strict=True)), in_order(
            result.fetchall()
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL result, comparing floats approximately."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = collect_sorted(df)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, datasets: Mapping[str, Path]
) -> None:
    """Check the query against the SQL on all datasets concurrently.

    The fuzz dataset ("hostile") runs with multiple partitions and a time zone with daylight saving transitions.
    """
    fuzz_session = spark.newSession()
    for name, value in {
        **MULTI_PARTITION_CONF,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }.items():
        fuzz_session.conf.set(name, value)

    def check_dataset(dataset: str, data_dir: Path) -> None:
        try:
            result_df = query(
                fuzz_session if dataset == "hostile" else spark, str(data_dir)
            )
            assert_matches_sql(result_df, sql, data_dir)
            assert_no_forbidden_operators(result_df)
        except Exception as error:
            error.add_note(f"on the {dataset} tables")
            raise

    with checking_stored_plans(fuzz_session):
        run_concurrently(
            spark, *(partial(check_dataset, *dataset) for dataset in datasets.items())
        )


def assert_no_forbidden_operators(df: DataFrame) -> DataFrame:
    """Assert that the physical plan contains none of the `FORBIDDEN_OPERATORS`, and return the DataFrame."""
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    return df


@contextmanager
def checking_stored_plans(session: SparkSession) -> Iterator[None]:
    """Check every DataFrame that the session writes or checkpoints for forbidden operators.

    Checking a job's result is not enough, because its plan only scans the materialized data.
    """
    dataframe_class = type(session.range(0))
    original_write = dataframe_class.write.fget
    original_checkpoint = dataframe_class.checkpoint

    def check_plan(df: DataFrame) -> DataFrame:
        return assert_no_forbidden_operators(df) if df.sparkSession is session else df

    patches = {
        "write": property(lambda df: original_write(check_plan(df))),
        "checkpoint": lambda df: original_checkpoint(check_plan(df)),
    }
    with patch.multiple(dataframe_class, **patches):
        yield


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

"""Readers that load input tables with their declared schemas.

A `data_dir` is a directory with one `<name>.parquet` per table, a warehouse root, or a `jdbc:` URL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lastro import filesystem
from lastro.operators.combine import tagged_union, union_all
from lastro.schemas.feeds import (
    ADDRESS_FEEDS,
    REGISTRY_BACKFILL,
    HEAD_OFFICE_FEEDS,
    REGISTRY,
)
from lastro.schemas.spec import TableSpec
from lastro.schemas.statements import REPORTS, STATEMENTS
from lastro.sinks.table import Table
from lastro.sources.database import Database, DatabaseTable, is_jdbc_url


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the declared columns of a table. Filters and column pruning are pushed down to the source."""
    if is_jdbc_url(data_dir):
        return DatabaseTable(spark, Database.from_environment(data_dir), spec).read()
    if filesystem.exists(spark, _parquet_path(data_dir, spec)):
        return spark.read.schema(spec.ddl).parquet(_parquet_path(data_dir, spec))
    if not exists_in_warehouse(spark, data_dir, spec):
        raise FileNotFoundError(f"There is no table {spec.name} in {data_dir}.")
    return Table(spark, data_dir, spec).read()


def exists_in_warehouse(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether `data_dir` is a warehouse that contains the table."""
    return not is_jdbc_url(data_dir) and Table(spark, data_dir, spec).exists()


def exists_in_folder(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    """Return whether the table exists in `folder`, as plain Parquet or as a warehouse table."""
    return filesystem.exists(spark, _parquet_path(folder, spec)) or exists_in_warehouse(
        spark, folder, spec
    )


def create_views(spark: SparkSession, folder: str, specs: Iterable[TableSpec]) -> None:
    """Register each table that exists in `folder` as a temp view of the same name."""
    for spec in specs:
        if exists_in_folder(spark, folder, spec):
            read_table(spark, folder, spec).createOrReplaceTempView(spec.name)


def stream_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<name>.parquet` as a stream. If it is a directory, files added later are picked up."""
    if not filesystem.exists(spark, _parquet_path(folder, spec)):
        raise FileNotFoundError(
            f"There is no {spec.name}.parquet to follow in {folder}."
        )
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob.
    return reader.parquet(f"{folder}/{{{spec.name}.parquet}}")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry staging table, unioned with any backfilled records."""
    if not exists_in_warehouse(spark, data_dir, REGISTRY_BACKFILL):
        return read_table(spark, data_dir, REGISTRY.table)
    return _union_with_table(
        read_table(spark, data_dir, REGISTRY_BACKFILL), data_dir, REGISTRY.table
    )


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw statement table unioned with any loaded reports, including duplicates and invalid rows."""
    if not exists_in_warehouse(spark, data_dir, REPORTS):
        return read_table(spark, data_dir, STATEMENTS)
    return _union_with_table(
        read_table(spark, data_dir, REPORTS).filter("line_no IS NOT NULL"),
        data_dir,
        STATEMENTS,
    )


def read_head_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the four head-office tables, with the table name in `source`."""
    return union_head_offices(lambda spec: read_table(spark, data_dir, spec))


def stream_head_offices(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_head_offices`."""
    return union_head_offices(
        lambda spec: stream_table(spark, folder, spec, files_per_batch)
    )


def union_head_offices(read_fn: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Read each of the four head-office tables with `read_fn` and union the results."""
    return tagged_union(
        {
            feed.name: read_fn(feed.table).withColumnRenamed(
                feed.name_column, "nome_instituicao"
            )
            for feed in HEAD_OFFICE_FEEDS
        }
    )


def read_address_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of the head-office and branch tables, with the table name in `source`."""
    return tagged_union(
        {
            feed.name: read_table(spark, data_dir, feed.table).select(*columns)
            for feed in ADDRESS_FEEDS
        }
    )


def _parquet_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.parquet"


def _union_with_table(df: DataFrame, folder: str, spec: TableSpec) -> DataFrame:
    """Conform `df` to the table's schema and union it with that table, if it exists in `folder`."""
    spark = df.sparkSession
    existing_dfs = (
        [read_table(spark, folder, spec)]
        if exists_in_folder(spark, folder, spec)
        else []
    )
    return union_all([*existing_dfs, spec.conform(df)])

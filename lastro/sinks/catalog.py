"""Spark catalog table helpers for SQL-based loads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lastro import filesystem
from lastro.schemas.spec import TableSpec


def create_table(
    spark: SparkSession, name: str, spec: TableSpec, location: str
) -> None:
    """Create an external table with the spec's schema at the given location, unless the table already exists."""
    escaped_path = (
        filesystem.qualify_path(spark, location)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl}) USING {spec.file_format} LOCATION '{escaped_path}'"
    )


def insert_select(spark: SparkSession, name: str, spec: TableSpec, query: str) -> None:
    """Insert a query's rows into the named table, matching the spec's columns by name."""
    columns = ", ".join(f"`{column}`" for column in spec.columns)
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM ({query})")

"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lastro.runtime import materialize
from lastro.schemas.feeds import DATE_COLUMN
from lastro.schemas.spec import TableSpec

# Environment variables for the JDBC URL and connection properties.
URL_ENV_VAR = "LASTRO_JDBC_URL"
PROPERTY_ENV_VARS = {
    "user": "LASTRO_JDBC_USER",
    "password": "LASTRO_JDBC_PASSWORD",
    "driver": "LASTRO_JDBC_CLASS",
}

TRANSFER_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Maximum number of attempts to load a staging table before the write fails.
MAX_TRANSFER_ATTEMPTS = 3

# `DatabaseTable` reads are range-partitioned on the first of these columns present in the spec.
PARTITION_COLUMNS = ("id", DATE_COLUMN)


def is_jdbc_url(location: str) -> bool:
    """Return whether `location` is a JDBC URL rather than a path."""
    return location.startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties. At most `connections` tasks connect concurrently.

    Writes are atomic. `prefix` is prepended to every table name to isolate trial runs from production tables.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    prefix: str = ""

    @classmethod
    def from_environment(cls, url: str | None = None) -> Database | None:
        """Create a `Database` from `url`, falling back to the environment. Return None if neither is set.

        Credentials always come from the environment, so that they stay out of code and command lines.
        """
        url = url or os.environ.get(URL_ENV_VAR)
        properties = {
            name: os.environ[key]
            for name, key in PROPERTY_ENV_VARS.items()
            if os.environ.get(key)
        }
        return cls(url, properties) if url else None

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        with self.transaction(df.sparkSession) as txn:
            txn.insert(df, table)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the table's rows, keeping its definition, indexes and grants."""
        with self.transaction(df.sparkSession) as txn:
            txn.delete(table)
            txn.insert(df, table)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Queue changes to any tables and apply them atomically, in order, if the block exits without error."""
        with ExitStack() as cleanup:
            txn = Transaction(spark, self, cleanup)
            yield txn
            self.execute(spark, *txn.statements)

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        since: object = None,
    ) -> DataFrame:
        """Read the table, range-partitioned on `partition_column` if given.

        `since` is an inclusive lower bound on that column, applied before the ranges are computed. Filters and
        projections on the result are pushed down to the database.
        """
        table = self.prefix + table
        return self.fetch(
            spark,
            table,
            (
                self._ranges(spark, table, partition_column, since)
                if partition_column
                else None
            ),
        )

    def fetch(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate."""
        return spark.read.jdbc(
            self.url,
            source,
            predicates=predicates,
            properties={**TRANSFER_OPTIONS, **self.properties},
        )

    def send(self, df: DataFrame, table: str) -> None:
        """Append `df` from the executors, with each task committing its own transaction."""
        options = {
            **TRANSFER_OPTIONS,
            **self.properties,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", options)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def _ranges(
        self, spark: SparkSession, table: str, column: str, since: object
    ) -> list[str]:
        """Build partition predicates that match each selected row exactly once, nulls included, under any collation.

        The database sorts the column and returns only its quantile boundaries. Spark's built-in `partitionColumn`
        uses equal-width ranges, which a single outlier date would skew, and supports neither strings nor timestamps
        without a time zone.
        """
        quoted_col = self.quoted(spark, column)
        base_filter = (
            f"{quoted_col} IS NOT NULL"
            if since is None
            else f"{quoted_col} >= {_to_sql_literal(since)}"
        )
        row_count = self.fetch(
            spark,
            f"(SELECT COUNT(*) AS total FROM {table} WHERE {base_filter}) counted",
        ).first()[0]
        positions = ", ".join(
            str(row_count * partition // self.connections + 1)
            for partition in range(self.connections)
        )
        ordered_sql = f"SELECT {quoted_col} AS cut FROM {table} WHERE {base_filter} ORDER BY {quoted_col}"
        numbered_sql = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) in_order"
        )
        quantiles = self.fetch(
            spark,
            f"(SELECT cut FROM ({numbered_sql}) numbered WHERE place IN ({positions})) cuts",
        ).collect()
        bounds = [
            _to_sql_literal(value)
            for value in sorted({value for (value,) in quantiles})[1:]
        ]
        lower_filters = [base_filter, *(f"{quoted_col} >= {bound}" for bound in bounds)]
        predicates = (
            " AND ".join([*lower_filters[:index], f"{quoted_col} < {bound}"])
            for index, bound in enumerate(bounds, 1)
        )
        last_predicate = " AND ".join(lower_filters)
        return [
            *predicates,
            (
                last_predicate
                if since is not None
                else f"({last_predicate}) OR {quoted_col} IS NULL"
            ),
        ]


class Transaction:
    """Collects SQL statements to run in a single transaction.

    Spark tasks commit independently, and a task is retried if its executor is lost just after committing. Rows are
    therefore loaded into a dedicated staging table and verified by row count, and the statements read from there.
    """

    def __init__(self, spark: SparkSession, database: Database, cleanup: ExitStack):
        self.spark = spark
        self.database = database
        self.statements: list[str] = []
        self._cleanup = cleanup

    def insert(self, df: DataFrame, table: str) -> None:
        """Queue an insert of `df`. A missing table is created immediately, with no rows."""
        table = self.database.prefix + table
        columns = ", ".join(
            self.database.quoted(self.spark, column) for column in df.columns
        )
        self.database.send(df.limit(0), table)
        self.statements.append(
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {self._stage(df)}"
        )

    def update(self, df: DataFrame, table: str, key: str) -> None:
        """Queue an update of the non-key columns of rows that match `df` on `key`, which must be unique in `df`."""
        table, staging = self.database.prefix + table, self._stage(df)
        key, *value_columns = (
            self.database.quoted(self.spark, column)
            for column in (key, *df.drop(key).columns)
        )
        self.database.execute(
            self.spark, f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key})"
        )
        set_clause = ", ".join(
            f"{column} = (SELECT {column} FROM {staging} WHERE {key} = {table}.{key})"
            for column in value_columns
        )
        self.statements.append(
            f"UPDATE {table} SET {set_clause} WHERE {key} IN (SELECT {key} FROM {staging})"
        )

    def delete(self, table: str, keys_df: DataFrame | None = None) -> None:
        """Queue a delete of all rows, or only those that match the single-column `keys_df`."""
        statement = f"DELETE FROM {self.database.prefix}{table}"
        if keys_df is not None:
            key = self.database.quoted(self.spark, *keys_df.columns)
            statement += f" WHERE {key} IN (SELECT {key} FROM {self._stage(keys_df)})"
        self.statements.append(statement)

    def _stage(self, df: DataFrame) -> str:
        expected_count = df.count()
        for _ in range(MAX_TRANSFER_ATTEMPTS):
            staging = f"lastro_work_{uuid.uuid4().hex}"
            self.database.send(df.limit(0), staging)
            self._cleanup.callback(
                self.database.execute, self.spark, f"DROP TABLE {staging}"
            )
            self.database.send(df, staging)
            if (
                self.database.fetch(
                    self.spark, f"(SELECT COUNT(*) AS sent FROM {staging}) counted"
                ).first()[0]
                == expected_count
            ):
                return staging
        raise RuntimeError(
            f"{expected_count} rows never arrived in the database exactly once."
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A database table defined by a `TableSpec`, supporting `read` and `append` like a warehouse table."""

    spark: SparkSession
    database: Database
    spec: TableSpec

    def read(self, since: object = None) -> DataFrame:
        """Read the table lazily, not as a snapshot. `since` is an inclusive lower bound on the ID or load time."""
        partition_column = next(
            (column for column in PARTITION_COLUMNS if column in self.spec.types), None
        )
        return self.spec.conform(
            self.database.read(self.spark, self.spec.name, partition_column, since)
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df`, which may be derived from this table, and return the written rows."""
        df = materialize(self.spec.conform(df))
        self.database.append(df, self.spec.name)
        return df


def _to_sql_literal(value: object) -> str:
    return (
        str(value)
        if isinstance(value, int)
        else "'" + str(value).replace("'", "''") + "'"
    )

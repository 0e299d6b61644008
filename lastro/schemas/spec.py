"""Declarative table specifications."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage options.

    `key` is the upsert key. It need not be unique: an upsert replaces all rows with a matching key,
    such as a whole day or a company's entire history.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @classmethod
    def like(cls, name: str, df: DataFrame, **storage_options) -> TableSpec:
        """Create a spec from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), **storage_options)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def types_without(self, *columns: str) -> dict[str, str]:
        """Return the column types excluding the given columns, for defining a derived table."""
        return {
            column: dtype
            for column, dtype in self.types.items()
            if column not in columns
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.types.items()
            )
        )


def string_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")

"""The warehouse: all persisted tables under one root directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lastro.runtime import run_concurrently, new_scratch_path
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import ADDRESS_HISTORY, COMPANY_HISTORY
from lastro.sinks.dimension import DimensionStore
from lastro.sinks.load_log import LoadLog
from lastro.sinks.table import Table
from lastro.sources.tables import read_table


class Warehouse:
    """The target of every load. Its root can also be passed to any query as the input `data_dir`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.addresses = DimensionStore(spark, self.root, ADDRESS_HISTORY)
        self.companies = DimensionStore(spark, self.root, COMPANY_HISTORY)
        self.log = LoadLog(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by `spec`, which may not exist yet."""
        return Table(self.spark, self.root, spec)

    def adopt(self, data_dir: str, *specs: TableSpec) -> Warehouse:
        """Seed the given tables by copying them from another directory or a database, skipping any that already exist."""
        missing_specs = [spec for spec in specs if not self.table(spec).exists()]
        run_concurrently(
            self.spark,
            *(
                partial(
                    self.table(spec).replace, read_table(self.spark, data_dir, spec)
                )
                for spec in missing_specs
            ),
        )
        return self

    def set_aside(
        self, spec: TableSpec, rejected_df: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Quarantine the rows a load rejected from `source_df`, replacing earlier rejects from the same source."""
        return self.table(spec).reload(rejected_df, source_df)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream, alongside the tables it writes."""
        return f"{self.root}/streams/{name}"

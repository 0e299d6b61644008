"""Sequential surrogate keys that are never reused."""

from __future__ import annotations

from pyspark.sql.functions import lit

from lastro.operators.numbering import get_max_id
from lastro.schemas.spec import TableSpec
from lastro.sinks.table import Table


class IdSequence:
    """The sequence for a table's `id` column.

    A write can delete the row with the highest id, and compaction then purges it. Other tables may still reference
    that id, so the high-water mark is persisted in a separate small table before each such write.
    """

    def __init__(self, table: Table):
        self.table = table
        self.noted = Table(
            table.spark,
            table.root,
            TableSpec(f"{table.spec.name}_last_id", {"id": "bigint"}),
        )

    def last_issued(self) -> int:
        """Persist and return the highest id the table has ever contained, or 0 if there is none."""
        last_id = get_max_id(
            self.table.read_with_hidden().select("id").union(self.noted.read())
        )
        self.retire_through(last_id)
        return last_id

    def retire_through(self, last_id: int) -> None:
        """Persist `last_id` as the high-water mark, reserving all ids up to and including it."""
        self.noted.replace(
            self.table.spark.range(1, numPartitions=1).select(lit(last_id).alias("id"))
        )

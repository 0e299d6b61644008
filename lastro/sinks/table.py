"""A Parquet or CSV table with atomic, append-only commits.

Spark cannot overwrite files that it is reading, and an interrupted overwrite loses data. Every write therefore goes
to a new `commit=<time>` directory, which becomes visible only once a marker file records its write mode:

* `_append` adds its rows;
* `_upsert` also supersedes earlier rows with matching keys;
* `_replace` supersedes all earlier rows.

Readers never see a partial write, and a DataFrame stays valid across later writes. This module never deletes
data; `superseded` lists the directories a retention policy may expire. Jobs may write disjoint rows to a table
concurrently, but a job that derives its rows from the table must be its only writer.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lastro import filesystem
from lastro.operators.combine import null_safe_join
from lastro.runtime import batched_listing, materialize, allow_small_partitions
from lastro.schemas.spec import TableSpec

logger = logging.getLogger(__name__)

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# CSV with a header row, configured so that every non-empty value round-trips exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# The commit marker signals completion, so no _SUCCESS file is needed.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

WriteCheck = Callable[[DataFrame], None]


class Table:
    """A table defined by a `TableSpec` and stored at `<root>/<spec.name>`.

    Each write returns the written rows, read back from storage. An optional `check` callback validates those
    rows before the commit and can abort it by raising, in which case they never become visible.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = root
        self.path = f"{root}/{spec.name}"
        self._options = CSV_OPTIONS if spec.file_format == "csv" else {}

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table has never been written."""
        commits = self._live_commits()
        df = self._scan(commits)
        upsert_ids = [
            commit_id for commit_id in list(commits)[1:] if commits[commit_id] == UPSERT
        ]
        if upsert_ids:
            latest_df = (
                self._scan(upsert_ids)
                .groupBy(*self.spec.key)
                .agg(F.max("commit").alias("_newest"))
            )
            if set(self.spec.key) <= set(self.spec.partition_by):
                latest_df = broadcast(
                    latest_df
                )  # At most one row per partition directory.
            df = null_safe_join(df, latest_df, self.spec.key, "left").filter(
                "_newest IS NULL OR commit >= _newest"
            )
        return df.selectExpr(*self.spec.columns)

    def read_with_hidden(self) -> DataFrame:
        """Return the current rows plus those superseded by upserts since the last replace."""
        return self._rows(self._live_commits())

    def append(self, df: DataFrame, check: WriteCheck | None = None) -> DataFrame:
        """Append `df` to the table."""
        return self._write(df, APPEND, check)

    def append_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently, skipping a committed batch that a restarted stream replays.

        If the batch's original commit has since been compacted and expired, return all rows of the compacted commit.
        """
        label = f"batch-{batch_id}"
        labelled_ids = self._marked(label).keys()
        committed_ids = (
            labelled_ids and labelled_ids & self._marked(APPEND, REPLACE).keys()
        )
        return (
            self._rows([min(committed_ids)])
            if committed_ids
            else self._write(df, APPEND, None, label)
        )

    def upsert(self, df: DataFrame, check: WriteCheck | None = None) -> DataFrame:
        """Write `df`, replacing all existing rows with matching keys."""
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} declares no key to upsert by.")
        return self._write(df, UPSERT, check)

    def reload(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Upsert `df`, derived from `source_df`, and delete source keys that no longer produce any rows.

        Deleting a key requires a full table rewrite, so that only happens if such a key has existing rows.
        """
        existed, key = self.exists(), self.spec.key
        written_df = self.upsert(df)
        if existed:
            missing_keys = (
                source_df.select(*key)
                .distinct()
                .subtract(written_df.select(*key).distinct())
            )
            stale_keys = materialize(
                self.read().select(*key).distinct().intersect(missing_keys)
            )
            if not stale_keys.isEmpty():
                self.replace(null_safe_join(self.read(), stale_keys, key, "left_anti"))
        return written_df

    def replace(self, df: DataFrame, check: WriteCheck | None = None) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from this table."""
        return self._write(df, REPLACE, check)

    def compact(self) -> None:
        """Rewrite the table as a single commit so that readers no longer need to merge commits.

        The new commit inherits the label of the last micro-batch, the only one that can still be replayed.
        """
        live_commits = self._live_commits()
        if len(live_commits) > 1:
            labels = [
                label
                for commit_id, label in self._marked("batch-*").items()
                if commit_id in live_commits
            ]
            self._write(self.read(), REPLACE, None, *labels[-1:])

    def folders(self) -> list[str]:
        """Return the directories of the live commits, oldest first."""
        return [self._folder(commit_id) for commit_id in self._live_commits()]

    def superseded(self) -> list[str]:
        """Return the directories of replaced or abandoned commits, which no new reader will open."""
        live_ids = self._live_commits()
        return [
            self._folder(n)
            for n in self._started_commits()
            if n not in live_ids and n < max(live_ids, default=0)
        ]

    def _write(
        self, df: DataFrame, mode: str, check: WriteCheck | None, *labels: str
    ) -> DataFrame:
        commit_id = max(max(self._started_commits(), default=0) + 1, time.time_ns())
        writer = (
            self._cluster(self.spec.conform(df))
            .write.format(self.spec.file_format)
            .options(**self._options)
        )
        with (
            allow_small_partitions(self.spark)
            if self.spec.partition_by and not self.spec.sort_by
            else nullcontext()
        ):
            writer.partitionBy(*self.spec.partition_by).save(
                self._folder(commit_id), **NO_SUCCESS_FILE
            )
        written_df = self._rows([commit_id])
        if check:
            check(written_df)
        for marker in (*labels, mode):
            filesystem.create_file(self.spark, f"{self._folder(commit_id)}/_{marker}")
        logger.info("Committed %s (%s)", self._folder(commit_id), mode)
        return written_df

    def _cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each task writes few partitions and skewed partitions are split across tasks.

        Tables with `sort_by` have only a few partitions, so they are sorted locally without a shuffle.
        """
        if self.spec.sort_by:
            return df.sortWithinPartitions(*self.spec.partition_by, *self.spec.sort_by)
        return (
            df.hint("rebalance", *self.spec.partition_by)
            if self.spec.partition_by
            else df
        )

    def _rows(self, commit_ids: Iterable[int]) -> DataFrame:
        return self._scan(commit_ids).selectExpr(*self.spec.columns)

    def _scan(self, commit_ids: Iterable[int]) -> DataFrame:
        reader = self.spark.read.format(self.spec.file_format).schema(
            f"{self.spec.ddl}, commit bigint"
        )
        paths = [self._folder(commit_id) for commit_id in commit_ids]
        if paths:
            reader = reader.options(basePath=self.path, **self._options)
        with batched_listing(self.spark):
            return reader.load(paths)

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/commit={commit_id}"

    def _started_commits(self) -> list[int]:
        paths = filesystem.glob_paths(self.spark, f"{self.path}/commit=*")
        return sorted(int(path.rpartition("=")[2]) for path in paths)

    def _live_commits(self) -> dict[int, str]:
        """Map commit ID to write mode, in order, for completed commits starting at the last replace."""
        commits = self._marked(APPEND, UPSERT, REPLACE)
        last_replace_id = max(
            (commit_id for commit_id, mode in commits.items() if mode == REPLACE),
            default=0,
        )
        return {
            commit_id: mode
            for commit_id, mode in commits.items()
            if commit_id >= last_replace_id
        }

    def _marked(self, *markers: str) -> dict[int, str]:
        paths = filesystem.glob_paths(
            self.spark, f"{self.path}/commit=*/_{{{','.join(markers)}}}"
        )
        matches = (re.search(r"commit=(\d+)/_([^/]+)$", path) for path in paths)
        return dict(sorted((int(match[1]), match[2]) for match in matches))

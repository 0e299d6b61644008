"""SCD Type 2 dimension storage with support for out-of-order observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from lastro.functions.dates import date_literal
from lastro.operators.combine import null_safe_join
from lastro.operators.history import (
    START_DATE_COLUMN,
    build_validity_intervals,
    deduplicate_daily_states,
    merge_versions,
    build_versions_from_states,
)
from lastro.operators.numbering import least, add_row_numbers
from lastro.operators.quality import (
    compute_id_metrics,
    compute_interval_metrics,
    raise_on_violations,
)
from lastro.runtime import materialize, run_concurrently
from lastro.schemas.star import HistorySpec
from lastro.sinks.id_series import IdSequence
from lastro.sinks.table import Table


class DimensionStore:
    """Stores a dimension's versions along with the daily observations they were derived from.

    Observations are retained to handle late-arriving data: if A was observed on days 1 and 9, a late B on day 5
    should produce A, B, A, but the single version A does not record the day 9 observation.
    """

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec):
        self.spec = spec
        self.versions = Table(spark, root, spec.table)
        self.observations = Table(spark, root, spec.stored_observations)
        self.ids = IdSequence(self.versions)

    def read(self) -> DataFrame:
        """Return all versions currently stored."""
        return self.versions.read()

    def merge(self, observations_df: DataFrame) -> DataFrame:
        """Merge a batch of observations, and return the batch deduplicated by key and day.

        Only keys whose history changes are written, in a single commit that is validated first. A version
        keeps its id as long as its start date is unchanged, and new ids continue the sequence. The merge
        is idempotent, so an interrupted load can be rerun.
        """
        had_observations = self.observations.exists()
        batch_df = self.observations.append(
            deduplicate_daily_states(observations_df, self.spec).withColumn(
                "year", year("day")
            )
        )
        if self.versions.exists():
            self._revise(batch_df)
            return batch_df
        # Include observations left by an interrupted initial load. Otherwise use the batch, already deduplicated.
        states_df = (
            deduplicate_daily_states(self.observations.read(), self.spec)
            if had_observations
            else batch_df
        )
        # Range partition by key so that one shuffle serves both the window functions and the id ordering.
        versions_df = build_versions_from_states(
            states_df.repartitionByRange(*self.spec.key), self.spec
        )
        self.versions.replace(self._with_ids(versions_df, after=0), self._check)
        return batch_df

    def inherit(self, versions_df: DataFrame, last_id: int) -> None:
        """Seed the dimension with externally built versions, closing each at the start of the next.

        Expects one version per key and start date. Existing ids are preserved, and ids up to `last_id` are reserved.
        """
        intervals_df = materialize(
            build_validity_intervals(
                versions_df.withColumnRenamed(START_DATE_COLUMN, "day"), self.spec.key
            )
        )
        raise_on_violations(compute_id_metrics(intervals_df), self.spec.table.name)
        self.ids.retire_through(last_id)
        self.versions.replace(intervals_df, self._check)

    def _revise(self, batch_df: DataFrame) -> None:
        revised_df, last_id = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(self._revised_histories(batch_df)),
            self.ids.last_issued,
        )
        if not revised_df.isEmpty():
            new_versions_df = self._with_ids(
                revised_df.filter("id IS NULL"), after=last_id
            )
            self.versions.upsert(
                revised_df.filter("id IS NOT NULL").unionByName(new_versions_df),
                self._check,
            )

    def _revised_histories(self, batch_df: DataFrame) -> DataFrame:
        """Rebuild each key's history from its earliest day in the batch. The scan prunes data older than the batch."""
        min_day = date_literal(least(batch_df, "day"))
        recent_df = self.observations.read().filter(
            (col("year") >= year(min_day)) & (col("day") >= min_day)
        )
        keys_df = batch_df.groupBy(*self.spec.key).agg(F.min("day").alias("_since"))
        states_df = null_safe_join(recent_df, keys_df, self.spec.key).filter(
            "day >= _since"
        )
        return merge_versions(
            null_safe_join(self.read(), keys_df, self.spec.key, "left_semi"),
            states_df,
            self.spec,
        )

    def _with_ids(self, versions_df: DataFrame, after: int) -> DataFrame:
        return add_row_numbers(
            versions_df, [*self.spec.key, START_DATE_COLUMN], "id", after
        )

    def _check(self, versions_df: DataFrame) -> None:
        raise_on_violations(
            compute_interval_metrics(versions_df, self.spec.key), self.spec.table.name
        )

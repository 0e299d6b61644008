"""SCD Type 2 history: build versions with validity intervals from dated observations.

A version is valid from `registration_date` through `date_end`, the day before the next version starts; the
latest version of a key is open-ended. Observations are first deduplicated by key and day with an aggregation,
so even for a heavily skewed key, a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lag, lead, lit, when

from lastro.functions.columns import record
from lastro.operators.combine import union_all
from lastro.operators.dedup import max_row_per_key
from lastro.schemas.star import HistorySpec

START_DATE_COLUMN = "registration_date"
END = "date_end"


def deduplicate_daily_states(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the highest-precedence observation for each key and day."""
    return max_row_per_key(
        observations, [*spec.key, "day"], ["precedence", *spec.attributes]
    )


def build_versions(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build one version, without an id, per run of unchanged attributes. Reverting to old values starts a new one."""
    return build_versions_from_states(
        deduplicate_daily_states(observations, spec), spec
    )


def build_versions_from_states(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Like `build_versions`, for observations that are already deduplicated by key and day."""
    return build_validity_intervals(
        filter_changed_rows(
            states.drop("precedence"), spec.key, "day", spec.attributes
        ),
        spec.key,
    )


def merge_versions(
    existing: DataFrame, states: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Merge batches from `deduplicate_daily_states` and return the full new history of the changed keys only.

    Existing versions are treated as observations on their start date, and incoming states for that date override
    them. A version reuses the id of the existing version with the same start date; otherwise its id is null. The
    result is exact if each key's states are complete from their earliest day on. Earlier versions are always retained.
    """
    existing_states = existing.select(
        *spec.key,
        col(START_DATE_COLUMN).alias("day"),
        "id",
        *spec.attributes,
        record(spec.attributes).alias("_stored"),
    )
    merged = max_row_per_key(
        union_all(
            [states.withColumn("_incoming", lit(True)), existing_states]
        ).repartition(*spec.key),
        [*spec.key, "day"],
        ["_incoming", "precedence", *spec.attributes],
        F.max("id").alias("id"),
        F.max("_stored").alias("_stored"),
    )
    precedes_batch = (
        F.max("_incoming").over(Window.partitionBy(*spec.key).orderBy("day")).isNull()
    )
    with_starts = merged.withColumn(
        "_starts",
        precedes_batch | differs_from_previous(spec.key, "day", spec.attributes),
    )
    is_changed = ~when(col("_starts"), record(spec.attributes)).eqNullSafe(
        col("_stored")
    )
    flagged = with_starts.withColumn(
        "_revised", F.max(is_changed).over(Window.partitionBy(*spec.key))
    )
    return build_validity_intervals(
        flagged.filter("_starts AND _revised").select(
            "id", *spec.key, "day", *spec.attributes
        ),
        spec.key,
    )


def differs_from_previous(
    key: Sequence[str], order_by: str, attributes: Sequence[str]
) -> Column:
    """Return a window expression that is true on a key's first row and wherever attributes differ from the last row."""
    state = record(attributes)
    return ~state.eqNullSafe(
        lag(state).over(Window.partitionBy(*key).orderBy(order_by))
    )


def filter_changed_rows(
    states: DataFrame, key: Sequence[str], order_by: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run of equal attribute values. The input must be unique by key and day."""
    return (
        states.withColumn("_starts", differs_from_previous(key, order_by, attributes))
        .filter("_starts")
        .drop("_starts")
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return versions.filter(col(END).isNull())


def label_actions(
    before: DataFrame, after: DataFrame, compare_columns: Sequence[str], revised: str
) -> DataFrame:
    """Add an `action` column to `after` that records what the load did to each version.

    The action is `inserted` for a new id, the label passed as `revised` if a compared column changed, or else `kept`.
    """
    values = record(compare_columns)
    previous = col("_previous")
    joined = after.join(before.select("id", values.alias("_previous")), "id", "left")
    action = (
        when(previous.isNull(), "inserted")
        .when(values != previous, revised)
        .otherwise("kept")
    )
    return joined.withColumn("action", action).drop("_previous")


def build_validity_intervals(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert rows that are unique by key and `day` into versions, each valid until the key's next version starts."""
    next_start = lead("day").over(Window.partitionBy(*key).orderBy("day"))
    return changes.withColumn(END, date_sub(next_start, 1)).withColumnRenamed(
        "day", START_DATE_COLUMN
    )

"""Peer analysis: clustering by revenue mix and anomaly detection on statements."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    transform,
    when,
)

from lastro.functions.amounts import safe_divide, sum_columns
from lastro.functions.text import trimmed
from lastro.operators.combine import salted_join
from lastro.operators.dedup import max_row_per_key
from lastro.plans.statements.cleaning import deduplicate_statements, revenue
from lastro.runtime import materialize
from lastro.schemas.statements import (
    CREDIT_REVENUE,
    LINE_ITEMS,
    NET_INCOME,
    REVENUE_COLUMNS,
)
from lastro.sources.tables import read_statements

NUM_PEER_GROUPS = 5
CLUSTERING_SEED = 7

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Floor on the estimated standard deviation, so that a tiny change in a flat series is not flagged as an anomaly.
MIN_SPREAD = 0.05
# Minimum number of values in a history or peer group needed to compute a z-score.
MIN_SAMPLE_SIZE = 5
# The usual threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
REVIEW_THRESHOLD = 3.5


def compute_revenue_mixes(statements: DataFrame) -> DataFrame:
    """Return each root's latest `period` with revenue and its `mix`: each revenue line's share, with negatives as 0."""
    revenue_lines = expr(
        f"array({', '.join(f'double(greatest({column}, 0))' for column in REVENUE_COLUMNS)})"
    )
    with_revenue = (
        deduplicate_statements(statements)
        .select("root", "period", revenue_lines.alias("lines"))
        .filter("array_max(lines) > 0")
    )
    latest = max_row_per_key(with_revenue, ["root"], ["period", "lines"])
    with_total = latest.withColumn(
        "total", aggregate("lines", lit(0.0), lambda acc, amount: acc + amount)
    )
    return with_total.select(
        "root",
        "period",
        transform("lines", lambda amount: amount / col("total")).alias("mix"),
    )


def revenue_mix_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institutions into five k-means peer groups by revenue mix, with each one's distance to its centroid.

    Shares are used instead of amounts, so a small lender's peers are lenders, not other small firms.
    """
    mixes = materialize(
        compute_revenue_mixes(read_statements(spark, data_dir))
    ).withColumn("features", array_to_vector("mix"))
    if mixes.isEmpty():
        clustered = mixes.withColumn("peer_group", lit(0))
    else:
        clustered = (
            KMeans(k=NUM_PEER_GROUPS, seed=CLUSTERING_SEED, predictionCol="peer_group")
            .fit(mixes)
            .transform(mixes)
        )
    mix_indices = range(len(REVENUE_COLUMNS))
    centroids = clustered.groupBy("peer_group").agg(
        array(*(avg(col("mix")[i]) for i in mix_indices)).alias("mean")
    )
    distance = sqrt(sum((col("mix")[i] - col("mean")[i]) ** 2 for i in mix_indices))
    with_centroids = clustered.join(
        broadcast(centroids), "peer_group"
    )  # Broadcast side has one row per group.
    return with_centroids.select(
        "root", "period", "peer_group", distance.alias("distance")
    )


def compute_statement_signals(statements: DataFrame) -> DataFrame:
    """Compute each statement's size, margin, overheads and credit share, unpivoted to `signal` and `value` rows."""
    quarterly_statements = deduplicate_statements(statements).withColumn(
        "revenue", revenue()
    )
    abs_revenue = F.abs("revenue")
    signals = {
        "size": asinh("revenue"),
        "margin": safe_divide(NET_INCOME, abs_revenue),
        "overheads": safe_divide(
            -sum_columns([LINE_ITEMS["d3"], LINE_ITEMS["d4"]]), abs_revenue
        ),
        "credit_share": safe_divide(CREDIT_REVENUE, abs_revenue),
    }
    with_signals = quarterly_statements.withColumns(
        {"institution_type": trimmed("ti"), **signals}
    )
    return with_signals.unpivot(
        ["root", "period", "institution_type"], list(signals), "signal", "value"
    )


def statement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every statement by how far it deviates from its institution's history and from its peers.

    For each signal, `own_score` is the robust z-score within the institution's own statements.
    `peer_score` is the robust z-score of that deviation among institutions of the same type and period, so a
    sector-wide shock is not flagged. `score` is their geometric mean, or whichever is not null. Each statement
    is reported with its highest-scoring `signal`, and `needs_review` is true if that score reaches the threshold.
    """
    history_window = Window.partitionBy("root", "signal")
    quartiles = [0.25, 0.5, 0.75]
    with_history_stats = compute_statement_signals(
        read_statements(spark, data_dir)
    ).withColumns(
        {
            "own": percentile("value", quartiles).over(history_window),
            "own_values": count("value").over(history_window),
        }
    )
    deviations = materialize(
        with_history_stats.withColumns(
            {
                "departure": col("value") - col("own")[1],
                "own_score": _robust_z_score("value", "own", "own_values"),
            }
        ).drop("own", "own_values")
    )
    peer_key = ["period", "institution_type", "signal"]
    peer_stats = deviations.groupBy(*peer_key).agg(
        percentile_approx("departure", quartiles).alias("peer"),
        count("departure").alias("peer_values"),
    )
    scored = (
        salted_join(deviations, peer_stats, peer_key)
        .withColumn("peer_score", _robust_z_score("departure", "peer", "peer_values"))
        .withColumn(
            "score",
            expr("coalesce(sqrt(own_score * peer_score), own_score, peer_score, 0)"),
        )
    )
    top_signals = max_row_per_key(
        scored, ["root", "period"], ["score", "signal", "own_score", "peer_score"]
    )
    return top_signals.withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)


def _robust_z_score(
    value_column: str, quartiles_column: str, count_column: str
) -> Column:
    """Return the absolute distance from the median in IQR-based standard deviations, or null for too small a sample."""
    q1, median, q3 = (col(quartiles_column)[index] for index in range(3))
    robust_stddev = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))
    return when(
        col(count_column) >= MIN_SAMPLE_SIZE,
        F.abs(col(value_column) - median) / robust_stddev,
    )

"""Next-quarter loss risk and revenue forecasts per institution.

Each example pairs a statement with the one three months later. Features are backward-looking and models are
trained only on examples up to a cut-off date, which prevents future statements from leaking into a score.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    signum,
    sqrt,
    var_samp,
    zeroifnull,
)

from lastro.functions.amounts import clamp, safe_divide
from lastro.functions.dates import date_literal, month_index
from lastro.operators.dedup import max_row_per_key
from lastro.plans.statements.cleaning import deduplicate_statements, revenue
from lastro.runtime import materialize, run_concurrently, new_scratch_path
from lastro.schemas.statements import NET_INCOME
from lastro.sources.tables import read_statements

LAST_TRAINING_PERIOD = date(2022, 9, 1)

# Lookback windows, in months, for the short-term and long-term features.
SHORT_TERM, LONG_TERM = 9, 57

LOSS_FEATURES = (
    "is_loss",
    "margin",
    "short_margin",
    "long_margin",
    "long_loss_rate",
    "steadiness",
)
REVENUE_FEATURES = (
    "to_short_level",
    "to_long_level",
    "to_previous",
    "peer_growth",
    "is_q1",
    "is_q2",
    "is_q3",
)

# Log-ratios are clamped to a factor of about two, so that a misreported statement cannot dominate the fit.
MAX_LOG_RATIO = 0.7


def build_loss_examples(statements: DataFrame) -> DataFrame:
    """Build `LOSS_FEATURES` for statements with a net income, plus `next_loss` where the next quarter is known."""
    net_income = col(NET_INCOME)
    margin = col("margin")
    quarterly_statements = deduplicate_statements(statements).filter(
        net_income.isNotNull()
    )
    base_features = quarterly_statements.select(
        "root",
        "period",
        (net_income < 0).cast("double").alias("is_loss"),
        clamp(
            coalesce(safe_divide(net_income, F.abs(revenue())), signum(net_income)), 1.0
        ).alias("margin"),
    )
    # Shrink short histories towards a prior margin of 0 with a standard deviation of 0.1.
    margin_stddev = sqrt(
        (zeroifnull(var_samp(margin).over(_trailing_window(LONG_TERM))) + 0.01) / 2
    )
    long_margin = F.sum(margin).over(_trailing_window(LONG_TERM)) / (
        count(margin).over(_trailing_window(LONG_TERM)) + 1
    )
    examples = base_features.withColumns(
        {
            "short_margin": avg(margin).over(_trailing_window(SHORT_TERM)),
            "long_margin": long_margin,
            "long_loss_rate": avg("is_loss").over(_trailing_window(LONG_TERM)),
            "steadiness": long_margin / margin_stddev,
            "next_loss": _value_at_quarter_offset("is_loss", 1) == 1,
        }
    )
    return materialize(examples)


def build_revenue_examples(statements: DataFrame) -> DataFrame:
    """Build `REVENUE_FEATURES` for statements with positive revenue, plus `next_revenue` where it is known."""
    quarterly_revenue = (
        deduplicate_statements(statements)
        .select("root", "period", revenue().alias("revenue"))
        .filter("revenue > 0")
    )
    log_revenue = col("level")
    base_features = materialize(
        quarterly_revenue.withColumn("level", log("revenue")).withColumns(
            {
                "to_short_level": avg(log_revenue).over(_trailing_window(SHORT_TERM))
                - log_revenue,
                "to_long_level": avg(log_revenue).over(_trailing_window(LONG_TERM))
                - log_revenue,
                "to_previous": _value_at_quarter_offset("level", -1) - log_revenue,
                "next_revenue": _value_at_quarter_offset("revenue", 1),
            }
        )
    )
    peer_growth = base_features.groupBy("period").agg(
        avg(clamp(-col("to_previous"), MAX_LOG_RATIO)).alias("peer_growth")
    )
    log_ratios = {
        name: clamp(zeroifnull(name), MAX_LOG_RATIO)
        for name in REVENUE_FEATURES
        if not name.startswith("is_")
    }
    quarter_flags = {
        f"is_q{quarter}": (F.quarter("period") == quarter).cast("double")
        for quarter in (1, 2, 3)
    }
    return base_features.join(broadcast(peer_growth), "period").withColumns(
        log_ratios | quarter_flags
    )  # Broadcast side has one row per month.


def train_loss_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled examples and save it."""
    labelled = examples.withColumn("label", col("next_loss").cast("double"))
    _fit(labelled, LOSS_FEATURES, "binomial", neutral_labels=[0.0, 1.0]).save(
        model_path
    )


def score_losses(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's `probability` of a next-quarter loss with the saved model."""
    predictions = _predict(examples, LOSS_FEATURES, model_path)
    return predictions.select(
        "root", "period", "next_loss", col("prediction").alias("probability")
    )


def train_revenue_model(examples: DataFrame, model_path: str) -> None:
    """Fit a ridge regression of next-quarter log growth on the labelled examples and save it."""
    labelled = examples.withColumn(
        "label", clamp(log("next_revenue") - col("level"), MAX_LOG_RATIO)
    )
    _fit(labelled, REVENUE_FEATURES, "gaussian", neutral_labels=[-0.1, 0.1]).save(
        model_path
    )


def forecast_revenue(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's next-quarter revenue as `forecast` with the saved model."""
    predictions = _predict(examples, REVENUE_FEATURES, model_path)
    forecast = exp(col("level") + col("prediction"))
    return predictions.select(
        "root", "period", "next_revenue", forecast.alias("forecast")
    )


def train_and_score_outlook(statements: DataFrame, model_dir: str) -> DataFrame:
    """Train both models on the full history, save them to a new directory, and score each root's latest statement."""
    loss_examples = build_loss_examples(statements)
    revenue_examples = build_revenue_examples(statements)
    loss_model_path = f"{model_dir}/loss"
    revenue_model_path = f"{model_dir}/revenue"
    run_concurrently(
        statements.sparkSession,
        partial(train_loss_model, loss_examples, loss_model_path),
        partial(train_revenue_model, revenue_examples, revenue_model_path),
    )
    loss_scores = score_losses(loss_examples, loss_model_path)
    forecasts = forecast_revenue(revenue_examples, revenue_model_path)
    scores = loss_scores.join(forecasts, ["root", "period"], "full")
    latest_scores = max_row_per_key(
        scores, ["root"], ["period", "probability", "forecast"]
    )
    return latest_scores.withColumnsRenamed(
        {"probability": "loss_probability", "forecast": "revenue_forecast"}
    )


def next_quarter_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each institution's loss risk and revenue for the unreported quarter after its latest `period`.

    `loss_probability` is null if that statement has no net income, and `revenue_forecast` if it has no revenue.
    """
    return train_and_score_outlook(
        read_statements(spark, data_dir), new_scratch_path(spark, "outlook-models")
    )


def loss_next_quarter_model(
    spark: SparkSession, data_dir: str, cut_off: date = LAST_TRAINING_PERIOD
) -> DataFrame:
    """Return the predicted next-quarter loss probability and the actual outcome for the holdout periods.

    The model is saved and reloaded for scoring, as it would be in later quarters.
    """
    train, holdout = _split_by_time(
        build_loss_examples(read_statements(spark, data_dir)), cut_off
    )
    model_path = new_scratch_path(spark, "loss-model")
    train_loss_model(train, model_path)
    return score_losses(holdout.filter("next_loss IS NOT NULL"), model_path)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = LAST_TRAINING_PERIOD
) -> DataFrame:
    """Return forecast and actual next-quarter revenue for the holdout periods.

    The model predicts growth rather than absolute revenue, so one model serves institutions of every size.
    """
    train, holdout = _split_by_time(
        build_revenue_examples(read_statements(spark, data_dir)), cut_off
    )
    model_path = new_scratch_path(spark, "revenue-model")
    train_revenue_model(train, model_path)
    return forecast_revenue(holdout.filter("next_revenue IS NOT NULL"), model_path)


def _history_window() -> WindowSpec:
    return Window.partitionBy("root").orderBy(month_index("period"))


def _trailing_window(months: int) -> WindowSpec:
    return _history_window().rangeBetween(-months, 0)


def _value_at_quarter_offset(column: str, offset: int) -> Column:
    return F.max(column).over(_history_window().rangeBetween(3 * offset, 3 * offset))


def _split_by_time(examples: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    """Split into train and holdout sets. The holdout starts a quarter later, once the last training label is known."""
    period = col("period")
    train_end = date_literal(cut_off)
    return examples.filter(period <= train_end), examples.filter(
        period >= add_months(train_end, 3)
    )


def _with_features(examples: DataFrame, feature_columns: tuple[str, ...]) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*feature_columns)))


def _fit(
    examples: DataFrame,
    feature_columns: tuple[str, ...],
    family: str,
    neutral_labels: list[float],
) -> GeneralizedLinearRegressionModel:
    """Fit on labelled examples plus one zero-feature row per neutral label, so empty or single-label data still fits."""
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *(lit(0.0).alias(feature) for feature in feature_columns),
        explode(lit(neutral_labels)).alias("label"),
    )
    train = (
        examples.filter("label IS NOT NULL").select(prior.columns).unionByName(prior)
    )
    return GeneralizedLinearRegression(family=family, regParam=0.001, tol=1e-3).fit(
        _with_features(train, feature_columns)
    )


def _predict(
    examples: DataFrame, feature_columns: tuple[str, ...], model_path: str
) -> DataFrame:
    return GeneralizedLinearRegressionModel.load(model_path).transform(
        _with_features(examples, feature_columns)
    )

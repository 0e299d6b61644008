"""Evaluate the models on held-out periods and against naive baselines."""

from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lastro.plans.learning.outlook import (
    loss_next_quarter_model,
    next_quarter_outlook,
    train_and_score_outlook,
    revenue_forecast,
)
from lastro.plans.learning.peers import (
    NUM_PEER_GROUPS,
    revenue_mix_peer_groups,
    compute_revenue_mixes,
    statement_anomaly_scores,
)
from lastro.plans.statements.cleaning import deduplicate_statements, revenue
from lastro.schemas.statements import CREDIT_REVENUE, NET_INCOME, STATEMENTS
from lastro.sources.tables import read_statements
from tests.support.builders import statement, write_tables
from tests.support.compare import collect_sorted


@pytest.fixture(scope="module")
def sample(datasets) -> str:
    return str(datasets["sample"])


@pytest.fixture(scope="module")
def own_figures(spark, sample) -> pd.DataFrame:
    statements = deduplicate_statements(read_statements(spark, sample))
    return statements.select(
        "root", "period", revenue().alias("own"), (col(NET_INCOME) < 0).alias("loss")
    ).toPandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_loss_model_beats_last_quarter_baseline(spark, sample, own_figures):
    scored = loss_next_quarter_model(spark, sample).toPandas().merge(own_figures)
    assert scored.period.min() == date(2022, 12, 1)
    assert roc_auc(scored.next_loss, scored.probability) > roc_auc(
        scored.next_loss, scored.loss
    )


def test_revenue_forecast_beats_last_quarter_baseline(spark, sample, own_figures):
    scored = revenue_forecast(spark, sample).toPandas().merge(own_figures)
    errors = np.log(
        scored[["forecast", "own"]]
        .astype(float)
        .div(scored.next_revenue.astype(float), axis=0)
    ).abs()
    assert errors.forecast.mean() < errors.own.mean()


@pytest.mark.parametrize(
    ("model", "score"),
    [(loss_next_quarter_model, "probability"), (revenue_forecast, "forecast")],
)
def test_future_statements_do_not_leak_into_scores(
    spark, sample, tmp_path, model, score
):
    overrides = {NET_INCOME: Decimal(-9), CREDIT_REVENUE: Decimal(10**12)}
    statements = pq.read_table(f"{sample}/{STATEMENTS.name}.parquet").to_pylist()
    perturbed = [
        row | overrides if str(row["data"]).endswith(("2023", "2024")) else row
        for row in statements
    ]
    before, after = (
        dict(
            collect_sorted(
                model(spark, folder).where("period = '2022-12-01'"), "root", score
            )
        )
        for folder in (
            sample,
            str(write_tables(tmp_path, {STATEMENTS.name: perturbed})),
        )
    )
    assert before
    assert {root: after[root] for root in before} == pytest.approx(before, rel=1e-6)


def test_outlook_beats_baseline_on_held_out_quarter(
    spark, sample, own_figures, tmp_path
):
    train_df = read_statements(spark, sample).where("NOT data <=> '03/2024'")
    predictions = (
        train_and_score_outlook(train_df, str(tmp_path))
        .where("period = '2023-12-01'")
        .toPandas()
        .merge(own_figures)
    )
    with_actuals = predictions.merge(
        own_figures[own_figures.period == date(2024, 3, 1)],
        on="root",
        suffixes=("", "_next"),
    )
    revenues = (
        with_actuals[["revenue_forecast", "own", "own_next"]]
        .astype(float)
        .query("own > 0 and own_next > 0")
    )
    errors = np.log(revenues.div(revenues.own_next, axis=0)).abs().mean()
    assert errors.revenue_forecast < errors.own
    labeled = with_actuals.dropna(subset=["loss", "loss_next"]).astype(
        {"loss": bool, "loss_next": bool}
    )
    assert roc_auc(labeled.loss_next, labeled.loss_probability) > roc_auc(
        labeled.loss_next, labeled.loss
    )


def test_peer_groups_explain_most_of_the_variance(spark, sample):
    groups = revenue_mix_peer_groups(spark, sample).toPandas()
    assignments = groups.merge(
        compute_revenue_mixes(read_statements(spark, sample)).toPandas(),
        validate="one_to_one",
    )
    mixes = pd.DataFrame(assignments.mix.tolist())
    assert set(assignments.peer_group) == set(range(NUM_PEER_GROUPS))
    residuals = mixes - mixes.groupby(assignments.peer_group).transform("mean")
    assert assignments.distance.tolist() == pytest.approx(
        np.linalg.norm(residuals, axis=1)
    )
    assert (assignments.distance**2).sum() <= (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum() / 2


def test_anomaly_scores_flag_outlier_but_not_market_wide_shock(spark, tmp_path):
    rng, statements = Random(1), []
    for code in range(1, 21):
        for year in range(2010, 2022):
            size = code * 1000 * rng.uniform(0.98, 1.02) * (0.5 if year == 2020 else 1)
            size *= 100 if (code, year) == (7, 2015) else 1
            statements.append(
                statement(str(code), f"12/{year}", a1=round(size), j=round(size / 10))
            )
    scores = statement_anomaly_scores(
        spark, str(write_tables(tmp_path, {STATEMENTS.name: statements}))
    )
    flagged = scores.where("needs_review")
    assert collect_sorted(flagged, "root", "period", "signal") == [
        ("00000007", date(2015, 12, 1), "size")
    ]


@pytest.mark.parametrize("dataset", ["hostile", "empty"])
@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (loss_next_quarter_model, "probability BETWEEN 0 AND 1"),
        (revenue_forecast, "forecast > 0 AND forecast < double('inf')"),
        (next_quarter_outlook, "loss_probability >= 0 OR revenue_forecast > 0"),
        (revenue_mix_peer_groups, "distance BETWEEN 0 AND 2"),
        (statement_anomaly_scores, "score >= 0 AND score < double('inf')"),
    ],
)
def test_scores_are_valid_on_edge_case_datasets(spark, datasets, dataset, query, valid):
    scores = query(spark, str(datasets[dataset]))
    assert set(collect_sorted(scores.selectExpr(valid))) == (
        set() if dataset == "empty" else {(True,)}
    )

"""Market reports based on income statements. Amounts may be cumulative, so they are never summed across periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    least,
    lit,
    percentile_approx,
    row_number,
    upper,
    when,
)

from lastro.functions.amounts import safe_divide, total
from lastro.functions.dates import month_index
from lastro.functions.text import trimmed
from lastro.operators.combine import null_safe_join
from lastro.operators.numbering import rank_descending
from lastro.plans.statements.cleaning import (
    deduplicate_statements,
    revenue,
    select_deduplicated_values,
)
from lastro.runtime import materialize
from lastro.schemas.statements import CREDIT_REVENUE, NET_INCOME
from lastro.sources.tables import read_statements

TOP_N_COMPETITORS = 5

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def conglomerate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank conglomerates by their members' total revenue in each period, with net income and market share.

    Names are matched case-insensitively. Institutions with no conglomerate count toward the market but are not ranked.
    """
    statements = select_deduplicated_values(
        read_statements(spark, data_dir),
        upper(trimmed("conglomerado")).alias("conglomerate"),
        revenue().alias("revenue"),
        col(NET_INCOME),
    )
    group_totals = materialize(
        statements.groupBy("period", "conglomerate").agg(
            count("*").alias("members"),
            total("revenue").alias("revenue"),
            total(NET_INCOME).alias("net_income"),
        )
    )
    market_totals = broadcast(
        group_totals.groupBy("period").agg(F.sum("revenue").alias("market"))
    )  # One row per month.
    ranked = rank_descending(
        group_totals.filter("conglomerate IS NOT NULL"),
        "revenue",
        "revenue_rank",
        within=["period"],
    )
    return (
        ranked.join(market_totals, "period")
        .withColumn("market_share", safe_divide("revenue", "market"))
        .drop("market")
    )


def credit_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and top-five share of credit revenue per state and period.

    A financial conglomerate counts as one competitor.
    """
    market_key = ["period", "state"]
    lenders = deduplicate_statements(
        read_statements(spark, data_dir), through=CREDIT_REVENUE
    ).filter(col(CREDIT_REVENUE) > 0)
    group_code = trimmed("codigo_conglomerado_financeiro")
    competitors = lenders.groupBy(
        "period",
        upper(trimmed("uf")).alias("state"),
        group_code.alias("group_code"),
        when(group_code.isNull(), col("root")).alias("lone_root"),
    ).agg(F.sum(CREDIT_REVENUE).alias("income"))
    market_totals = competitors.groupBy(*market_key).agg(
        count("*").alias("competitors"),
        total("income").alias("credit_revenue"),
        F.sum(F.pow("income", 2)).alias("squares"),
    )
    # Spark's window group limit keeps only the top five rows per market in each task before the shuffle.
    rank = row_number().over(Window.partitionBy(*market_key).orderBy(desc("income")))
    top_competitors = competitors.withColumn("place", rank).filter(
        col("place") <= TOP_N_COMPETITORS
    )
    return null_safe_join(
        market_totals,
        top_competitors.groupBy(*market_key).agg(F.sum("income").alias("leading")),
        market_key,
    ).select(
        *market_key,
        "competitors",
        "credit_revenue",
        least(safe_divide("squares", F.pow("credit_revenue", 2)), lit(1.0)).alias(
            "hhi"
        ),
        safe_divide("leading", "credit_revenue").alias("top5_share"),
    )


def net_income_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year net income growth and the current streak of consecutive quarterly losses.

    Gaps are not filled: growth is null if the prior-year quarter is missing, and a missing quarter ends a streak.
    """
    incomes = deduplicate_statements(read_statements(spark, data_dir)).select(
        "root",
        "period",
        col(NET_INCOME).alias("net_income"),
        month_index("period").alias("month"),
    )
    # Periods a whole number of quarters apart form one series; off-cycle months fall into a separate one.
    incomes = incomes.withColumn("series", col("month") % 3)
    window = Window.partitionBy("root", "series").orderBy("month")
    is_loss = col("net_income") < 0
    follows_loss = (lag("net_income").over(window) < 0) & (
        lag("month").over(window) == col("month") - 3
    )
    with_prior = incomes.withColumns(
        {
            "prior_net_income": F.max("net_income").over(window.rangeBetween(-12, -12)),
            "run_start": when(follows_loss, None).otherwise(col("month")),
        }
    )
    streak = (col("month") - F.max("run_start").over(window)) / 3 + 1
    return with_prior.select(
        "root",
        "period",
        "net_income",
        "prior_net_income",
        safe_divide(
            col("net_income") - col("prior_net_income"), F.abs("prior_net_income")
        ).alias("growth"),
        when(is_loss, streak).otherwise(0).cast("int").alias("loss_streak"),
    )


def approx_net_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate net income quantiles per period using a mergeable sketch.

    The mean is not useful because a few very large institutions skew it. Each estimate is an actual reported amount.
    """
    incomes = materialize(
        deduplicate_statements(read_statements(spark, data_dir))
        .select("period", col(NET_INCOME).alias("income"))
        .dropna()
    )
    as_double = col("income").cast("double")
    approx_quantiles = percentile_approx(
        as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = broadcast(
        incomes.groupBy("period").agg(approx_quantiles.alias("estimates"))
    )  # One row per month.
    # The sketch uses doubles, which lose precision, so look up the exact amount for each estimate.
    exact_amounts = (
        F.min(when(as_double == col("estimates")[index], col("income"))).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        incomes.join(estimates, "period")
        .groupBy("period")
        .agg(count("*").alias("institutions"), *exact_amounts)
    )

"""Quality rules that evaluate a document on its text and on its host's failure rate.

Rule failures are counted per host. Raw rates are unreliable for hosts with few documents, so each rate is shrunk
towards the mean with a beta prior estimated from all hosts. The host classifications are then joined back to the
documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    var_samp,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column
from lastro.llm.batches import apply_text_udf
from lastro.llm.joins import join_lookup
from lastro.llm.words import split_lines, split_words
from lastro.runtime import materialize

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Failure condition for each rule, as a SQL predicate over the metrics. Base rules apply even to trusted hosts.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
SOFT_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
}

# Minimum and maximum effective sample size of the prior, in documents, regardless of the variance between hosts.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with pseudo-counts of `alpha` failures and `beta` passes."""

    alpha: float
    beta: float

    def shrink(self, failures: Column, trials: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.alpha) / (trials + self.alpha + self.beta)


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, stripping a leading `www.` or `m.`. Return null if there is no host."""
    return regexp_replace(
        lower(try_parse_url(as_column(url), lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def check_documents(
    docs_df: DataFrame, host: ColumnOrName, soft_rules: Mapping[str, str] = SOFT_RULES
) -> DataFrame:
    """Return `doc_id`, `host`, the `METRICS`, `base_failed` and the names of the `failed_rules` for each document.

    * `word_chars` counts the code points in words, and `n_symbols` the characters matching `SYMBOL_PATTERN`.
    * `n_dup_lines` counts the lines that contain a word and duplicate an earlier line.
    * `n_repeat_words` counts the words in 8-grams that occur more than once, including the first occurrence.
    """
    metrics = apply_text_udf(
        docs_df.sparkSession,
        "text",
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in METRICS),
    )
    metrics_df = docs_df.select(
        "doc_id", as_column(host).cast("string").alias("host"), metrics.alias("metrics")
    )
    failures = [
        when(expr(rule), name) for name, rule in {**BASE_RULES, **soft_rules}.items()
    ]
    return metrics_df.select("doc_id", "host", "metrics.*").withColumns(
        {
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
            "failed_rules": array_compact(array(*failures)),
        }
    )


def classify_hosts(
    checked_df: DataFrame, rules: Sequence[str], trust_below: float, block_above: float
) -> DataFrame:
    """Aggregate checked documents to one row per `host`, with `n_docs`, shrunk failure rates and `host_verdict`.

    `<rule>_rate` is the failure rate for one rule. `failure_rate` is the rate of failing any rule and determines
    whether the host is `trusted`, `ordinary` or `blocked`.
    """
    failures = {name: array_contains("failed_rules", name) for name in rules}
    failures["failure"] = size("failed_rules") > 0
    counts_df = materialize(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            *(count_if(failed).alias(name) for name, failed in failures.items()),
        )
    )
    priors = fit_priors(counts_df, list(failures))
    rates = [
        prior.shrink(col(name), col("n_docs")).alias(f"{name}_rate")
        for name, prior in priors.items()
    ]
    rate = col("failure_rate")
    verdict = (
        when(rate > block_above, "blocked")
        .when(rate < trust_below, "trusted")
        .otherwise("ordinary")
    )
    return counts_df.select("host", "n_docs", *rates).withColumn(
        "host_verdict", verdict
    )


def fit_priors(counts_df: DataFrame, columns: Sequence[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior to each column of failure counts out of `n_docs`, using the method of moments over all hosts.

    The mean is the unweighted average of the host rates, so one very large host cannot dominate the prior.
    The strength is derived from the overdispersion of the rates relative to binomial sampling (Kleinman, 1973).
    """
    rates = {name: col(name) / col("n_docs") for name in columns}
    moment_exprs = [
        struct(avg(rate), var_samp(rate)).alias(name) for name, rate in rates.items()
    ]
    mean_inverse_n, *moments = counts_df.agg(
        avg(1 / col("n_docs")), *moment_exprs
    ).first()
    return {
        name: _prior_from_moments(mean or 0.0, variance, mean_inverse_n)
        for name, (mean, variance) in zip(columns, moments, strict=True)
    }


def apply_host_rules(
    docs_df: DataFrame,
    host: ColumnOrName = "source",
    soft_rules: Mapping[str, str] = SOFT_RULES,
    trust_below: float = 0.05,
    block_above: float = 0.6,
) -> DataFrame:
    """Return the `check_documents` output with the host's `failure_rate` and `host_verdict`, plus a `kept` flag.

    A document is rejected if it fails a base rule or its host is blocked. A document that fails only soft rules is
    kept if its host is trusted. For URLs, pass `host=host_of("url")`.

    Only `doc_id`, `text` and the host are read. Null or empty text has no words and fails. A document without a host
    gets a null rate and an ordinary verdict. Every row is counted and returned, including rows with null or duplicate
    ids. A rate exactly at a threshold is ordinary. Empty input returns an empty DataFrame.
    """
    checked_df = materialize(check_documents(docs_df, host, soft_rules))
    hosts_df = classify_hosts(
        checked_df, [*BASE_RULES, *soft_rules], trust_below, block_above
    )
    joined_df = join_lookup(
        checked_df,
        hosts_df.select("host", "failure_rate", "host_verdict"),
        ["host"],
        "left",
    )
    passes = expr(
        "host_verdict = 'trusted' OR host_verdict = 'ordinary' AND size(failed_rules) = 0"
    )
    return joined_df.fillna("ordinary", "host_verdict").withColumn(
        "kept", ~col("base_failed") & passes
    )


def _prior_from_moments(
    mean: float, variance: float | None, mean_inverse_n: float | None
) -> BetaPrior:
    min_strength, strength = PRIOR_STRENGTH_BOUNDS
    if variance and mean_inverse_n < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
            1 - mean_inverse_n
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    metrics = [
        words.counts,
        words.total_by_spelling(pc.utf8_length(words.distinct)),
        words.total_by_spelling(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        lines.counts - lines.distinct_counts(),
        words.in_repeated_windows(REPEAT_WINDOW),
    ]
    return pa.StructArray.from_arrays(metrics, METRICS)

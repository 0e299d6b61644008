"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each document's utility is linear in its text features, and the probability that it is preferred to another is the
logistic function of their utility difference. The weights are thus a logistic regression on feature differences.
Preferences do not identify an intercept, so the decision threshold is a quantile of the utilities of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lastro.llm.batches import to_list_array, apply_text_udf
from lastro.llm.joins import join_lookup, anti_join_on_keys
from lastro.llm.words import split_lines, split_words
from lastro.runtime import materialize

# Each word class yields one feature: the fraction of a text's words that match its pattern.
WORD_CLASS_PATTERNS = {
    "plain": r"^\pL+[.,;:]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "short": r"^\pL{1,3}\PL*$",
    "long": r"^.{15}",
    "letterless": r"^\PL+$",
    "with_digit": r"\pN",
    "with_symbol": r"[#*$%&|<>{}=~^_\\]",
    "with_punctuation_run": r"[\pP\pS]{2}",
    "sentence_end": r"\pL[.?!]$",
    "clause_end": r"\pL[,;:]$",
}
FEATURES = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "distinct_lines",
    "in_repeated_triples",
    "in_repeated_passages",
    *WORD_CLASS_PATTERNS,
)

# Histogram bin width for utilities. They are clipped to +/- UTILITY_LIMIT, beyond which scores saturate at 0 or 1.
BIN_WIDTH = 1 / 128
UTILITY_LIMIT = 256.0
NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per entry in `FEATURES` and the minimum utility required to keep a document."""

    weights: tuple[float, ...]
    threshold: float = -UTILITY_LIMIT

    def utility(self, features: Column) -> Column:
        weighted_sum = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)), lit(0.0)
        )
        return greatest(least(weighted_sum, lit(UTILITY_LIMIT)), lit(-UTILITY_LIMIT))

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold, or 0 for a text with no words."""
        has_words = features[FEATURES.index("log_words")] > 0
        return when(
            has_words, 1 / (1 + exp(self.threshold - self.utility(features)))
        ).otherwise(0.0)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose text scores at least 0.5, preserving all columns. Requires no shuffle."""
        return docs.filter(self.score(_text_features_column(docs)) >= 0.5)

    def keep_described(self, docs: DataFrame, features_df: DataFrame) -> DataFrame:
        """Filter like `keep`, reusing the `extract_features` output for `docs`.

        The join is much cheaper than recomputing the features. Rejected rows are matched on both ID and text hash,
        since an ID may be null or shared with a text that passes.
        """
        rejected_df = (
            features_df.filter(self.score(col("features")) < 0.5)
            .select("doc_id", "text_hash")
            .distinct()
        )
        return anti_join_on_keys(
            docs, [docs["doc_id"], xxhash64(docs["text"])], rejected_df
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `text_hash` and `features`. Features depend only on the row's full text."""
    features = _text_features_column(docs).alias("features")
    return materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), features)
    )


def build_preference_pairs(
    labels: DataFrame, max_pairs: int = 50_000, num_draws: int = 16
) -> DataFrame:
    """Pair documents with `quality` 1 (`winner`) with documents with `quality` 0 (`loser`).

    Each of `num_draws` rounds hashes the labelled documents into buckets, and each bucket yields at most one pair.
    The result is a deterministic sample of at most `max_pairs`. Rows with a null ID or any other label are ignored.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    minority_count = min(
        labels.selectExpr("count_if(quality = 0)", "count_if(quality = 1)").first()
    )
    num_draws = min(num_draws, max_pairs)
    num_buckets = max(min(minority_count, max_pairs // num_draws), 1)
    draws_df = labels.withColumn("draw", explode(sequence(lit(1), lit(num_draws))))
    draw_hash = xxhash64("doc_id", "draw")
    sampled_ids = [
        min_by("doc_id", when(col("quality") == label, draw_hash)) for label in (1, 0)
    ]
    pairs_df = draws_df.groupBy("draw", pmod(draw_hash, lit(num_buckets))).agg(
        sampled_ids[0].alias("winner"), sampled_ids[1].alias("loser")
    )
    return pairs_df.filter("winner != loser").select("winner", "loser")


def fit(
    features_df: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Fit the weights on pairs of `winner` and `loser` IDs. The model rejects nothing until its threshold is set.

    At most `max_pairs` distinct pairs are sampled by hash and collected to the driver for Newton's method. Pairs that
    reference an unknown document are skipped. A duplicate ID uses its maximum feature array. With no pairs, all
    weights are 0.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs_df = materialize(
        distinct_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    )
    doc_ids_df = pairs_df.select(
        explode(array("winner", "loser")).alias("doc_id")
    ).distinct()
    doc_features = (
        join_lookup(features_df, doc_ids_df, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features"))
    )
    joined_df = pairs_df.join(doc_features.toDF("winner", "better"), "winner").join(
        doc_features.toDF("loser", "worse"), "loser"
    )
    diff_table = joined_df.select(
        "winner", "loser", zip_with("better", "worse", lambda a, b: a - b).alias("gap")
    ).toArrow()
    diffs = pc.list_flatten(
        diff_table.sort_by([("winner", "ascending"), ("loser", "ascending")])["gap"]
    )
    return QualityModel(
        tuple(
            _minimise_logistic_loss(
                diffs.to_numpy().reshape(-1, len(FEATURES)), l2_penalty
            ).tolist()
        )
    )


def set_threshold_at_quantile(
    model: QualityModel, features_df: DataFrame, quantile: float
) -> QualityModel:
    """Set the threshold so that the lowest `quantile` of all documents falls below it.

    Uses a bounded-size histogram over all documents. Every document in the bin containing the quantile is kept,
    including ties. The threshold is the midpoint between the highest rejected bin and the lowest kept bin.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("The quantile must be between 0 and 1.")
    bins, counts = _compute_utility_histogram(model, features_df, count("*"))
    cutoff_idx = int(
        np.searchsorted(np.cumsum(counts), round(quantile * counts.sum()), "right")
    )
    if cutoff_idx == 0:
        return replace(model, threshold=-UTILITY_LIMIT)
    lowest_kept_bin = bins[cutoff_idx] if cutoff_idx < len(bins) else bins[-1] + 1
    return replace(
        model,
        threshold=float(bins[cutoff_idx - 1] + 1 + lowest_kept_bin) / 2 * BIN_WIDTH,
    )


def find_best_quantile(
    model: QualityModel, features_df: DataFrame, labels: DataFrame
) -> float:
    """Return the corpus quantile whose threshold misclassifies the fewest labels, taking the middle one on ties."""
    label_counts = [
        count_if(col("quality") == label).alias(name)
        for name, label in (("good", 1), ("bad", 0))
    ]
    labelled_df = join_lookup(
        features_df,
        labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*label_counts),
        ["doc_id"],
        "left",
    )
    bins, counts, positives, negatives = _compute_utility_histogram(
        model, labelled_df, count("*"), F.sum("good"), F.sum("bad")
    )
    if not (positives.any() and negatives.any()):
        return 0.0
    # errors[i] is the error count, up to a constant, of a threshold just below bin i: positives minus negatives below it.
    errors = np.cumsum(positives - negatives) - (positives - negatives)
    candidates = np.flatnonzero(errors == errors.min())
    midpoint = (bins[max(candidates[0] - 1, 0)] + bins[candidates[-1]]) / 2
    cutoff_idx = candidates[np.searchsorted(bins[candidates], midpoint)]
    return float(counts[:cutoff_idx].sum() / counts.sum())


def train(
    features_df: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = 50_000,
) -> QualityModel:
    """Train a model on `labels` (`doc_id`, `quality`) and set its threshold at `quantile`.

    The quantile defaults to the result of `find_best_quantile`. Labels for unknown documents, null labels and null
    IDs are ignored. If either class is missing or there are no documents, the model keeps every text with at least
    one word. Null text is treated as empty and scores 0. Identical texts get identical scores, regardless of their
    IDs and other columns.
    """
    model = fit(features_df, build_preference_pairs(labels, max_pairs), max_pairs)
    return set_threshold_at_quantile(
        model,
        features_df,
        (
            find_best_quantile(model, features_df, labels)
            if quantile is None
            else quantile
        ),
    )


def _compute_utility_histogram(
    model: QualityModel, features_df: DataFrame, *aggregates: Column
) -> list[np.ndarray]:
    """Return the sorted non-empty utility bins, followed by one array of per-bin values for each aggregate."""
    utility_bin = floor(model.utility(col("features")) / BIN_WIDTH).alias("bin")
    histogram = (
        features_df.groupBy(utility_bin)
        .agg(*map(zeroifnull, aggregates))
        .toArrow()
        .sort_by("bin")
    )
    return [column.to_numpy() for column in histogram.columns]


def _minimise_logistic_loss(diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the weights minimising mean(log(1 + exp(-diffs @ weights))), L2-regularised on unit-scaled features."""
    weights = np.zeros(diffs.shape[1])
    if not len(diffs):
        return weights
    # Floor the scale so that a near-constant feature in the sample does not get a huge weight.
    scale = np.maximum(
        np.sqrt(np.mean(np.square(diffs, dtype=np.float64), axis=0)), 0.1
    )
    diffs = diffs / scale
    for _ in range(NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = l2_penalty * weights - error_prob @ diffs / len(diffs)
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(
            diffs
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def _text_features_column(docs: DataFrame) -> Column:
    return apply_text_udf(docs.sparkSession, "text", _compute_features, "array<float>")


def _compute_features(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    lines = split_lines(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    features = {
        "log_words": np.log1p(words.counts),
        "shortness": np.exp(-words.counts / 16),
        "log_word_length": np.log1p(
            words.total_by_spelling(pc.utf8_length(words.distinct)) / n_words
        ),
        "log_line_length": np.log1p(words.counts / n_lines),
        "distinct_words": words.distinct_counts() / n_words,
        "distinct_lines": lines.distinct_counts() / n_lines,
        "in_repeated_triples": words.in_repeated_windows(3) / n_words,
        "in_repeated_passages": words.in_repeated_windows(8) / n_words,
    }
    for word_class, pattern in WORD_CLASS_PATTERNS.items():
        features[word_class] = (
            words.total_by_spelling(pc.match_substring_regex(words.distinct, pattern))
            / n_words
        )
    matrix = np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)
    return to_list_array(matrix.ravel(), np.full(len(texts), len(FEATURES)))

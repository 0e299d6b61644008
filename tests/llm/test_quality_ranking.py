import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lastro.llm import joins
from lastro.llm.quality_ranking import (
    FEATURES,
    QualityModel,
    set_threshold_at_quantile,
    extract_features,
    fit,
    build_preference_pairs,
    train,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support.compare import in_order, get_physical_plan, collect_sorted

# Synthetic corruptions used to generate low-quality documents.
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text[:30] * 12,
]
GOOD_DOCS = {
    doc_id: generate_prose(doc_id, 40 + doc_id) for doc_id in range(240) if doc_id % 5
}
BAD_DOCS = {
    doc_id: CORRUPTIONS[doc_id % 3](generate_prose(doc_id, 40 + doc_id))
    for doc_id in range(0, 240, 5)
}


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, quality int").coalesce(1)


def make_features_df(spark, matrix):
    features = pa.array(matrix.tolist(), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(matrix)), "features": features})
    )


def test_fit_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(500, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES)) / 3
    pairs = rng.integers(500, size=(20_000, 2))
    swap_mask = (
        rng.logistic(size=len(pairs))
        > (matrix[pairs[:, 0]] - matrix[pairs[:, 1]]) @ weights
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    preferences_df = spark.createDataFrame(
        pa.table({"winner": pairs[:, 0], "loser": pairs[:, 1]})
    )
    assert fit(
        make_features_df(spark, matrix), preferences_df
    ).weights == pytest.approx(weights, abs=0.06)


def test_model_rejects_unlabeled_corrupted_docs_and_scores_edge_cases(
    spark, as_if_large
):
    rows = [
        *GOOD_DOCS.items(),
        *BAD_DOCS.items(),
        (1, GOOD_DOCS[1]),
        (None, generate_prose(1, 99)),
        *enumerate(EDGE_CASE_TEXTS[:3], 300),
    ]
    labels = [(doc_id, int(doc_id in GOOD_DOCS)) for doc_id in range(120)] + [
        (None, 0),
        (999, 0),
        (121, None),
        (1, 1),
    ]
    docs_df = documents(spark, rows, clashing=["features", "quality", "good", "bin"])
    filtered_df = train(extract_features(docs_df), make_labels_df(spark, labels)).keep(
        docs_df
    )
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")] == [
        None,
        1,
        *GOOD_DOCS,
    ]


def test_training_tolerates_one_mislabeled_document(spark):
    docs_df = documents(spark, (GOOD_DOCS | BAD_DOCS).items())
    labels = [(doc_id, int(doc_id in GOOD_DOCS)) for doc_id in range(120)] + [(122, 0)]
    accepted_ids = {
        row.doc_id
        for row in train(extract_features(docs_df), make_labels_df(spark, labels))
        .keep(docs_df)
        .collect()
    }
    assert accepted_ids <= GOOD_DOCS.keys() and len(accepted_ids) >= 0.97 * len(
        GOOD_DOCS
    )


def test_features_are_finite_and_cover_end_of_long_text(spark):
    long_text = generate_prose(1, 150_000)
    rows = extract_features(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " $$$"]))
    ).collect()
    assert np.isfinite([row.features for row in rows]).all()
    assert [row.features[FEATURES.index("with_symbol")] > 0 for row in rows[-2:]] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.6, 6), (1, 10)]
)
def test_threshold_follows_quantile_without_splitting_ties(spark, quantile, rejected):
    utilities = np.array([1, 2, 3, 3, 3, 3, 4, 5, 6, 7])
    one_hot_weights = np.eye(len(FEATURES))[0]
    model = set_threshold_at_quantile(
        QualityModel(tuple(one_hot_weights.tolist())),
        make_features_df(spark, np.outer(utilities, one_hot_weights)),
        quantile,
    )
    assert (utilities < model.threshold).sum() == rejected


def test_preference_pairs_respect_max_pairs_and_prefer_good_docs(spark):
    labels_df = spark.range(3000).select(
        col("id").alias("doc_id"), (col("id") % 3 > 0).cast("int").alias("quality")
    )
    pairs = build_preference_pairs(labels_df, max_pairs=500).collect()
    assert 400 < len(pairs) <= 500
    assert all(winner % 3 and not loser % 3 for winner, loser in pairs)


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "$$$"), (3, None)]])
def test_single_class_labels_keep_all_docs_with_words(spark, rows):
    docs_df = documents(spark, rows)
    assert (
        collect_sorted(
            train(extract_features(docs_df), make_labels_df(spark, [(1, 1)])).keep(
                docs_df
            )
        )
        == rows[:2]
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_precomputed_features_filter_by_text_despite_duplicate_or_null_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    accepted_rows = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (2, generate_prose(2, 50)),
        (None, generate_prose(3, 50)),
    ]
    rejected_rows = [
        (2, "too short"),
        (None, "too short"),
        (None, None),
        (3, ""),
        (4, "short"),
        (4, "short"),
    ]
    docs_df = documents(
        spark,
        accepted_rows + rejected_rows,
        clashing=["text_hash", "features", "unwanted_0"],
    )
    length_model = QualityModel(
        tuple(float(name == "log_words") for name in FEATURES), threshold=3.0
    )
    filtered_df = length_model.keep_described(docs_df, extract_features(docs_df))
    assert filtered_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        filtered_df
    )
    assert (
        collect_sorted(filtered_df, "doc_id", "text")
        == collect_sorted(length_model.keep(docs_df), "doc_id", "text")
        == in_order(accepted_rows)
    )

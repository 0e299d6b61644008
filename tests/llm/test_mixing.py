from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from lastro.llm import mixing
from lastro.llm.mixing import count_words, mix, filter_sampled, topic_by_cues
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, words_of
from tests.support.compare import (
    evaluate_column_function,
    in_order,
    get_physical_plan,
    collect_sorted,
)

DIMENSIONS = {name: name for name in ("source", "lang", "topic")}
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "pt": 0.4},
    "topic": {"law": 1, "art": 2},
}


def skewed_corpus(spark, size):
    """Build a corpus skewed toward one source, with language correlated with source."""
    rng, rows = Random(1), []
    for doc_id in range(size):
        source = rng.choices(["web", "books", "news", None], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "pt"
        rows.append(
            (
                doc_id,
                "w " * rng.randint(1, 9),
                source,
                lang,
                rng.choice(["law", "art", "art", "spam"]),
            )
        )
    return documents(spark, rows, *DIMENSIONS)


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        value = row.cell[dimension]
        totals[value if value in TARGETS[dimension] else None] += (
            row.n_tokens * row[weight_col]
        )
    return +totals


def tempered_quotas(sizes, budget):
    quotas = {}
    sorted_values = sorted(sizes, key=sizes.get)
    for i, value in enumerate(sorted_values):
        share = sizes[value] ** 0.7 / sum(
            sizes[other] ** 0.7 for other in sorted_values[i:]
        )
        quotas[value] = min(sizes[value], budget * share)
        budget -= quotas[value]
    return quotas


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(
    spark, as_if_large
):
    mixed = mix(
        skewed_corpus(spark, 20_000), DIMENSIONS, count_words(), TARGETS, fraction=0.3
    )
    assert not any(
        operator in get_physical_plan(mixed)
        for operator in ("Python", "Arrow", "Pandas")
    )
    rows = mixed.collect()
    budget = 0.3 * sum(row.n_tokens for row in rows)
    assert len(rows) == 20_000 and all(0 <= row.probability <= 1 for row in rows)
    for dimension, weights in TARGETS.items():
        quotas = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert sum_tokens_by(rows, dimension, "probability") == pytest.approx(
            quotas, rel=1e-3
        )
        assert sum_tokens_by(rows, dimension, "kept") == pytest.approx(quotas, rel=0.06)


@pytest.mark.parametrize("spread_out", [False, True])
def test_high_cardinality_sources_each_get_temperature_scaled_quota(
    spark, monkeypatch, spread_out
):
    if spread_out:
        monkeypatch.setattr(mixing, "ONE_TASK_CELLS", 0)
    cells = [
        (None if rank == 300 else f"site {rank}", lang, size // rank)
        for rank in range(1, 1001)
        for lang, size in (("en", 100_000), ("pt", 30_000 * (1 + rank % 3)))
    ]
    schema = "doc_id bigint, source string, lang string, size bigint"
    docs = spark.createDataFrame(
        [(doc_id, *cell) for doc_id, cell in enumerate(cells)], schema
    )
    rows = mix(docs, {"source": "source", "lang": "lang"}, "size").collect()
    assert len(rows) == len(cells)
    for dimension in ("source", "lang"):
        sizes, weighted_sizes = Counter(), Counter()
        for row in rows:
            sizes[row.cell[dimension]] += row.n_tokens
            weighted_sizes[row.cell[dimension]] += row.n_tokens * row.probability
        assert weighted_sizes == pytest.approx(
            tempered_quotas(sizes, sizes.total() / 2), rel=2e-3
        )


def test_rare_value_is_fully_sampled_and_sample_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [(doc_id, "w", "web" if doc_id >= 100 else "books") for doc_id in range(1000)],
        "source",
    )
    results = [
        mix(df, {"source": "source"}, count_words(), fraction=0.55, exponent=0)
        for df in (docs, docs.repartition(5))
    ]
    assert dict(
        collect_sorted(results[0], "cell.source", "probability")
    ) == pytest.approx({"books": 1.0, "web": 0.5})
    assert collect_sorted(filter_sampled(results[0])) == collect_sorted(
        filter_sampled(results[1])
    )


def test_equal_length_texts_with_null_ids_are_sampled_independently_without_recounting(
    spark,
):
    docs = documents(spark, [(None, f"text {i}", "web") for i in range(2000)], "source")
    sampled = filter_sampled(
        mix(docs, {"source": "source"}, count_words(), fraction=0.5)
    )
    assert "regexp" not in get_physical_plan(sampled)
    assert sampled.count() == pytest.approx(1000, abs=70)


def test_warns_on_conflicting_targets(spark):
    docs = documents(
        spark, [(1, "w", "web", "en"), (2, "w", "books", "pt")], "source", "lang"
    )
    targets = {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "pt": 3}}
    with pytest.warns(UserWarning, match="not all met"):
        mix(docs, {"source": "source", "lang": "lang"}, count_words(), targets)


def test_fraction_of_one_keeps_all_edge_case_rows(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)])
    ]
    rows += [(None, "no id", "a"), (9, "twice", ""), (9, "twice", "")]
    docs = documents(
        spark,
        rows,
        "source",
        clashing=["doc", "cell", "probability", "kept", "value_0", "n_tokens"],
    )
    mixed = mix(docs, {"source": "source"}, count_words(), fraction=1)
    assert collect_sorted(mixed, "n_tokens") == in_order(
        (len(words_of(row[1])),) for row in rows
    )
    assert filter_sampled(mixed).columns == docs.columns
    assert collect_sorted(filter_sampled(mixed)) == collect_sorted(docs)


@pytest.mark.parametrize("rows", [[], [(1, "a", "web")]])
def test_corpus_without_tokens_yields_empty_sample(spark, rows):
    mixed = mix(documents(spark, rows, "source"), {"source": "source"}, lit(None))
    assert collect_sorted(mixed, "n_tokens", "probability", "kept") == [
        (0, 0.0, False)
    ] * len(rows)


def test_classifies_topic_by_keywords(spark):
    expected = {
        'x = "MIT License"': "code",
        "MIT License": "legal",
        "Contact us": "contact",
        "a": "general",
        None: "general",
    }
    assert evaluate_column_function(spark, topic_by_cues, expected) == expected

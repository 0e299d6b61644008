from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.host_rules import METRICS, apply_host_rules, fit_priors, host_of
from lastro.llm.words import split_lines, split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, words_of
from tests.support.compare import evaluate_column_function, in_order, collect_sorted


def reference_metrics(text, ngram_size=8):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(ngram_size)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\r", max_size=60), max_size=5), st.integers(1, 8))
def test_repetition_is_counted_per_document(texts, ngram_size):
    words, lines = (
        split(pa.array(texts, pa.string())) for split in (split_words, split_lines)
    )
    actual = zip(
        lines.counts - lines.distinct_counts(),
        words.in_repeated_windows(ngram_size),
        strict=True,
    )
    assert list(actual) == [reference_metrics(text, ngram_size)[3:] for text in texts]


def test_returns_metrics_for_all_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000) + "\n" + generate_prose(1, 24),
        "a " * 9,
        "x <b> & y\nx <b> & y\r\nx <b> & y\n \n ",
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    rows += [(None, generate_prose(2, 30), None), rows[3], rows[3]]
    result = apply_host_rules(
        documents(
            spark, rows, "source", clashing=["host", "kept", "n_words", "metrics"]
        )
    )
    assert collect_sorted(result, "doc_id", *METRICS) == in_order(
        (row[0], *reference_metrics(row[1])) for row in rows
    )
    assert collect_sorted(
        result.filter("host IS NULL"), "failure_rate", "host_verdict", "kept"
    ) == [(None, "ordinary", True)]
    assert collect_sorted(result.filter("NOT base_failed"), "doc_id") == [(None,), (6,)]


def test_host_is_blocked_or_trusted_only_with_enough_documents(spark, as_if_large):
    clean, borderline, junk = (
        generate_prose(1, 40),
        generate_prose(2, 40) + " ###### ",
        "too short",
    )
    texts_by_host = {
        "spam": [clean] + [junk] * 150,
        "unlucky": [clean, junk, junk],
        "careful": [borderline, junk] + [clean] * 150,
        **{f"usual{i}": [borderline, junk] + [clean] * 10 for i in range(12)},
    }
    rows = [
        (len(text), text, host)
        for host, texts in texts_by_host.items()
        for text in texts
    ]
    result = apply_host_rules(documents(spark, rows, "source")).collect()
    assert len(result) == len(rows)
    verdicts = {row.host: row.host_verdict for row in result}
    assert [verdicts[host] for host in ("spam", "unlucky", "careful", "usual0")] == [
        "blocked",
        "ordinary",
        "trusted",
        "ordinary",
    ]
    kept_keys = {(row.host, row.doc_id) for row in result if row.kept}
    assert kept_keys == {
        (host, len(clean)) for host in texts_by_host if host != "spam"
    } | {("careful", len(borderline))}


def test_fit_priors_recovers_beta_parameters(spark):
    rng = Random(1)
    sizes = [rng.randint(1, 60) for _ in range(8000)]
    counts = pa.table(
        {
            "n_docs": sizes,
            "failed": [rng.binomialvariate(n, rng.betavariate(2, 8)) for n in sizes],
        }
    )
    prior = fit_priors(spark.createDataFrame(counts), ["failed"])["failed"]
    assert (prior.alpha, prior.beta) == pytest.approx((2, 8), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [], "source")).collect() == []


def test_extracts_host_from_url(spark):
    expected = {
        "https://WWW.Example.org:8/a?b": "example.org",
        "http://m.example": "m.example",
        "no url": None,
        None: None,
    }
    assert evaluate_column_function(spark, host_of, expected) == expected

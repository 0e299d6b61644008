"""All names, numbers, addresses and keys in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.pii import segments
from lastro.llm.pii.crf import NUM_FEATURES, OUTSIDE_LABEL, Lattice, SemiCrf, fit
from lastro.llm.pii.examples import generate_synthetic_examples
from lastro.llm.pii.patterns import Span, find_base_spans
from lastro.llm.pii.scan import (
    detect_pii,
    generate_synthetic_annotations,
    scan_texts,
    train,
)
from lastro.llm.pii.segments import TokenizedText
from lastro.llm.queries import personal_data_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose

FRAGMENTS = [
    "a",
    "b.c",
    "_",
    "@",
    ".",
    "-",
    " ",
    "\n",
    "+1",
    "(",
    ")",
    "0",
    "255",
    "256",
    "1.2",
    "4111111111111111",
    "٣",
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_label_sequences(model, tokens):
    """Return (score, spans) for every possible labelling of a single line."""
    segment_scores = {
        (start, length): label_scores
        for length, starts, features in tokens.candidates()
        for start, label_scores in zip(starts, model.scores(features), strict=True)
    }

    def enumerate_from(position, prev_label):
        if position == len(tokens):
            yield 0.0, []
            return
        entities = [
            (length, label, label_scores[label])
            for (start, length), label_scores in segment_scores.items()
            if start == position
            for label in (1, 2)
        ]
        for length, label, score in [(1, OUTSIDE_LABEL, 0.0), *entities]:
            spans = (
                [tokens.span(model.kinds[label - 1], position, length)] if label else []
            )
            for suffix_score, suffix_spans in enumerate_from(position + length, label):
                yield score + model.transitions[
                    prev_label, label
                ] + suffix_score, spans + suffix_spans

    return list(enumerate_from(1, OUTSIDE_LABEL))


def random_model(seed):
    model = SemiCrf.untrained(["phone", "card"])
    model.weights[:] = np.random.default_rng(seed).normal(size=model.weights.shape) / 4
    model.weights[NUM_FEATURES:] *= 6
    model.weights[NUM_FEATURES + OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    return model


@pytest.fixture(scope="module")
def model(spark):
    return train(
        generate_synthetic_annotations(
            documents(
                spark,
                enumerate(
                    [
                        *EDGE_CASE_TEXTS,
                        *(generate_prose(seed, 50) for seed in range(400)),
                    ]
                ),
            )
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_highest_scoring_labelling(seed):
    model = random_model(seed)
    tokens = TokenizedText("\n12 ab 3-4 5 x\n")
    assert model.decode(tokens) == max(enumerate_label_sequences(model, tokens))[1]


@pytest.mark.parametrize("seed", range(4))
def test_pruning_keeps_all_potentially_optimal_segments(seed):
    model = random_model(seed)
    tokens = TokenizedText(
        f"\n{generate_prose(seed, 300)}\nMr. Smith (x@example.org), 192.0.2.7\n"
    )
    model.weights[:NUM_FEATURES] -= 0.15
    transitions = model.transitions
    max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
        transitions - transitions[[OUTSIDE_LABEL]]
    ).max(axis=1)
    expected = {
        (starts[segment], length, label)
        for length, starts, features in tokens.candidates()
        for segment, label in np.argwhere(model.scores(features) + max_gain > 0)
    }
    assert (
        expected
        and {candidate[:3] for candidate in model.contenders(tokens)} == expected
    )


@settings(deadline=None, database=None)
@given(st.text())
def test_tokens_are_alphanumeric_runs_or_single_characters(line):
    tokens = TokenizedText(text := f"\n{line}\n")
    expected = [match.span() for match in re.finditer(r"[^\W_]+|\S|\n", text)]
    assert list(zip(tokens.starts, tokens.ends, strict=True)) == expected


def test_segment_deduplication_does_not_change_features(monkeypatch):
    text = "\n".join(
        [
            "",
            *(
                line
                for line, _ in generate_synthetic_examples(
                    [generate_prose(1, 50)], 200, seed=1
                )
            ),
            "",
        ]
    )
    with_dedup = list(TokenizedText(text).candidates())
    monkeypatch.setattr(
        segments, "_distinct", lambda values: (np.arange(len(values)),) * 2
    )
    np.testing.assert_equal(with_dedup, list(TokenizedText(text).candidates()))


@settings(deadline=None, database=None)
@given(st.text())
def test_batched_token_attrs_and_word_hashes_match_per_token_results(line):
    tokens = TokenizedText(
        text := f"\n{line} at DOT Dot ΟΔΟΣ Σ İzmir ǅamija 1º ª x² ٣4 Ⅷ 東京 McCoy a1b2c3d4e5f6\n"
    )
    words = [
        text[start:end] for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    token_attrs = zip(
        *(tokens.traits[name].tolist() for name in segments.TOKEN_ATTRS_DTYPE.names),
        strict=True,
    )
    assert list(token_attrs) == [segments._compute_token_attrs(word) for word in words]
    assert tokens.traits["word"].tolist() == [
        xxhash.xxh3_64_intdigest(word.lower().encode()) for word in words
    ]


def test_token_attrs_are_computed_once_per_word_shape():
    segments._compute_token_attrs.cache_clear()
    TokenizedText(
        f"\n{' '.join(f'Item{number} {number}' for number in range(1000, 3000))}\n"
    )
    assert segments._compute_token_attrs.cache_info().misses < 10


def test_segment_shapes_are_computed_once_for_repeated_text(monkeypatch):
    tokens = TokenizedText(f"\n{'Some plain words, and some more. ' * 500}\n")
    input_sizes = []
    original_distinct = segments._distinct
    monkeypatch.setattr(
        segments,
        "_distinct",
        lambda values: input_sizes.append(len(values)) or original_distinct(values),
    )
    assert SemiCrf.untrained(["phone"]).decode(tokens) == []
    assert sum(input_sizes) < 3 * len(tokens)


@pytest.mark.parametrize(
    "line",
    [
        "",
        " ",
        "...",
        "(",
        "x",
        "\n\n",
        "1.2.3.256 a\n1.2.3.255 a\n" * 9,
        "_a@b.c +1 202",
    ],
)
def test_scores_are_exact_for_edge_case_lines_and_validated_spans_among_near_misses(
    line,
):
    model = random_model(3)
    tokens = TokenizedText(f"\n{line}\n")
    transitions = model.transitions
    max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
        transitions - transitions[[OUTSIDE_LABEL]]
    ).max(axis=1)
    assert list(model.contenders(tokens)) == [
        (starts[segment], length, label, model.scores(features)[segment, label])
        for length, starts, features in tokens.candidates()
        for segment, label in np.argwhere(model.scores(features) + max_gain > 0)
    ]


def test_learns_and_detects_annotated_plain_word_entities():
    examples = [
        ("ask Mr. Smith about it", [Span("person", 8, 13)]),
        ("name: JOHN SMITH", [Span("person", 6, 16)]),
        ("password: correcthorse", [Span("secret", 10, 22)]),
        ("nothing to see here", []),
    ]
    predictions = scan_texts(
        pa.array([line for line, _ in examples]),
        fit(examples * 16, ["person", "secret"], epochs=3),
    )
    for predicted_spans, (_, gold_spans) in zip(
        predictions.to_pylist(), examples, strict=True
    ):
        assert [
            (span["kind"], span["start"], span["end"]) for span in predicted_spans
        ] == gold_spans


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    model = random_model(1)
    examples = [
        ("12 ab 3-4 5", [Span("card", 6, 9), Span("phone", 10, 11)]),
        ("x 7", []),
    ]
    expected = 0
    for line, gold_spans in examples:
        labellings = enumerate_label_sequences(model, TokenizedText(f"\n{line}\n"))
        gold_score = next(
            score
            for score, spans in labellings
            if spans == [(kind, start + 1, end + 1) for kind, start, end in gold_spans]
        )
        expected += np.logaddexp.reduce([score for score, _ in labellings]) - gold_score
    lattice = Lattice(examples, model.kinds)
    loss, weight_rows, gradient = lattice.loss_and_gradient(model)
    assert loss == pytest.approx(expected)
    for i, label in [(0, 1), (40, 2), (-1, 1), (-2, 0), (-3, 2)]:
        perturbed = random_model(1)
        perturbed.weights[weight_rows[i], label] += 1e-3
        assert (lattice.loss_and_gradient(perturbed)[0] - loss) / 1e-3 == pytest.approx(
            gradient[i, label], abs=2e-3
        )


def test_exact_match_precision_and_recall_on_held_out_entities(model):
    examples = generate_synthetic_examples(
        generate_prose(1000, 3000).split("\n"), 600, seed=1000
    )
    gold = {(line, *span) for line, spans in examples for span in spans}
    predicted = {
        (line, kind, start - 1, end - 1)
        for line, _ in examples
        for kind, start, end in model.decode(TokenizedText(f"\n{line}\n"))
    }
    assert len(gold & predicted) >= 0.95 * max(len(gold), len(predicted))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("please call (202) 555-0143 today", [("phone", "(202) 555-0143", False)]),
        (
            "😀\nsee jane [at] example [dot] org",
            [("email", "jane [at] example [dot] org", False)],
        ),
        ("ana [AT] mail [DOT] com", [("email", "ana [AT] mail [DOT] com", False)]),
        (
            "from 192.0.2.7 by Mr. Tovan Quell",
            [("ip", "192.0.2.7", True), ("person", "Tovan Quell", False)],
        ),
        (
            "was born on 1984-03-21 and left on 1999-04-22",
            [("birth_date", "1984-03-21", False)],
        ),
        (
            "Apache License, Version 2.0 of 2004, page 12, 4111111111111112, 999.1.300.4",
            [],
        ),
    ],
)
def test_model_detects_pii_missed_by_regexes_and_ignores_hard_negatives(
    model, text, expected
):
    spans = scan_texts(pa.array([text]), model)[0].as_py()
    assert [
        (span["kind"], text[span["start"] : span["end"]], span["base"])
        for span in spans
    ] == expected


def test_handles_edge_case_rows(spark, model):
    long_text = (
        f"{generate_prose(1, 100_000)}\n{'a' * 200_000} {'7' * 200_000}, x@example.org"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    result = detect_pii(documents(spark, rows, clashing=["spans"]), model).collect()
    expected = [("email", len(long_text) - 13, len(long_text), True)]
    assert [(row.doc_id, row.spans) for row in result] == [
        (doc_id, expected if doc_id is None else []) for doc_id, _ in rows
    ]


def test_empty_corpus_yields_annotations_and_untrained_model_detects_nothing(spark):
    empty_docs = documents(spark, [])
    annotated = generate_synthetic_annotations(empty_docs, lines=8)
    assert annotated.count() == 8
    untrained = train(annotated.limit(0))
    assert untrained.decode(TokenizedText("\ncall (202) 555-0143\n")) == []
    assert detect_pii(empty_docs, untrained).collect() == []


def test_sample_data_retains_base_spans_and_clean_documents_have_no_spans(
    spark, data_root
):
    rows_by_id = {
        row.doc_id: row
        for row in personal_data_spans(spark, str(data_root / "sf0.01")).collect()
    }
    for doc in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        row = rows_by_id.pop(doc["doc_id"])
        if not re.search("[0-9@]", doc["text"]):
            assert row.spans == ""
            continue
        base_spans = reference_base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id

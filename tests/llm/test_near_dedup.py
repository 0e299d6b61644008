import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lastro.llm.batches import to_binary_array
from lastro.llm.near_dedup import crowds
from lastro.llm.near_dedup.forest import LshForest, search
from lastro.llm.near_dedup.groups import drop_near_duplicates, group_near_duplicates
from lastro.llm.near_dedup.shingles import SimilarityConfig, build_shingle_sets
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, words_of
from tests.support.compare import in_order, collect_sorted


def shingles_of(text):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_pairs(rows, threshold):
    shingle_sets = [
        (doc_id, shingles_of(text)) for doc_id, text in rows if doc_id is not None
    ]
    similar_pairs = (
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y and len(x & y) >= Fraction(threshold) * len(x | y)
    )
    return {(max(pair), min(pair)) for pair in similar_pairs if pair[0] != pair[1]}


def brute_force_dedup(rows, threshold):
    component = {doc_id: doc_id for doc_id, _ in rows}
    for edge in brute_force_pairs(rows, threshold):
        low, high = sorted(component[node] for node in edge)
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    return in_order(
        (doc_id, len(shingles_of(text)), component[doc_id], component[doc_id] == doc_id)
        for doc_id, text in rows
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "the", "of", f"new{seed}"])
    return " ".join(words)


def near_duplicate_corpus():
    """Build near-threshold copies (with and without the original), a chain of edits and texts sharing a passage."""
    texts = [
        apply_random_edits(generate_prose(1, 120), seed % 5, seed)
        for seed in range(100)
    ]
    texts += [apply_random_edits(generate_prose(2, 150), 2, seed) for seed in range(60)]
    texts += [
        f"{generate_prose(3, 90)} {generate_prose(100 + seed, 2 * seed)}"
        for seed in range(50)
    ]
    texts.append(generate_prose(4, 100))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 1, seed))
    Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \n", max_size=40), max_size=5))
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(hashes) for hashes in build_shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    raw_sets = list(map(shingles_of, texts))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


def test_minhash_estimates_jaccard_similarity():
    texts = [generate_prose(1, 500), apply_random_edits(generate_prose(1, 500), 15, 1)]
    signature_a, signature_b = build_shingle_sets(pa.array(texts), 5).min_hashes(4000)
    a, b = map(shingles_of, texts)
    assert (signature_a == signature_b).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.025
    )


def test_dense_cluster_grouping_matches_brute_force(spark, as_if_large):
    rows = near_duplicate_corpus()
    assert collect_sorted(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85))
    ) == brute_force_dedup(rows, "0.85")


def test_exact_search_finds_all_cross_component_pairs_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "HOLDERS_PER_SLICE", 9)
    rows = near_duplicate_corpus()
    labelled_docs = documents(spark, rows).withColumn("component", col("doc_id") % 40)
    candidate_pairs = set(
        collect_sorted(
            crowds.find_cross_component_pairs(labelled_docs, SimilarityConfig(0.85))
        )
    )
    true_pairs = {
        (high, low)
        for high, low in brute_force_pairs(rows, "0.85")
        if (high - low) % 40
    }
    assert true_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(true_pairs)


def test_lsh_forest_bounds_candidates_in_large_cluster_and_pairs_copies_with_original(
    spark,
):
    texts = [generate_prose(1, 200)] + [
        apply_random_edits(generate_prose(1, 200), 3, seed) for seed in range(600)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    forest = LshForest()
    signatures = {
        "doc_id": range(len(texts)),
        "n_shingles": shingle_sets.sizes,
        "signature": to_binary_array(shingle_sets.min_hashes(forest.digits)),
    }
    pairs = collect_sorted(
        search(spark.createDataFrame(pa.table(signatures)), forest, SimilarityConfig())[
            0
        ]
    )
    assert len(pairs) < forest.region_size * len(texts)
    assert {(doc_id, 0) for doc_id in range(1, len(texts))} <= set(pairs)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    numbers = [str(i) for i in range(30)]
    long_text = generate_prose(5, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "École",
        "école",
        long_text,
        long_text + " more",
        long_text[:200_000],
    ]
    # Sets of 20, 16 and 12 shingles: the Jaccard similarity of the first two is exactly the threshold.
    texts += [" ".join(numbers[:24]), " ".join(numbers[:20]), " ".join(numbers[:16])]
    rows = [
        *enumerate(texts, -3),
        (None, "one"),
        (50, generate_prose(6, 40)),
        (50, generate_prose(6, 40)),
        (50, generate_prose(7, 40)),
        (49, generate_prose(7, 41)),
    ]
    docs = documents(
        spark, rows, clashing=["component", "low", "signature", "kept", "n_shingles"]
    )
    assert collect_sorted(group_near_duplicates(docs)) == brute_force_dedup(rows, "0.8")


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    docs = documents(spark, [], clashing=["kept"])
    result = drop_near_duplicates(docs)
    assert (result.columns, result.collect()) == (docs.columns, [])

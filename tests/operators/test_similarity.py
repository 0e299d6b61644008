"""Test the edit-distance search against a brute-force comparison of all pairs."""

import re
from random import Random
from string import ascii_uppercase

import duckdb
import pytest

from lastro.operators import similarity
from lastro.operators.similarity import generate_candidate_pairs, find_nearest_matches
from lastro.runtime import materialize, materialize_as_parquet
from tests.support.builders import table
from tests.support.compare import in_order, get_physical_plan, collect_sorted

LETTERS = "ABCDE "


def add_typos(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[position + rng.randrange(2) :]
        )
    return text


def brute_force_nearest(
    name: str, candidates: list[tuple[str, int]], max_distance: int
) -> tuple:
    texts = [text for text, _ in candidates]
    distances = duckdb.execute(
        "SELECT [levenshtein(?, text) FOR text IN ?]", [name, texts]
    ).fetchone()[0]
    best_match = min(
        (distance, label, text)
        for distance, (text, label) in zip(distances, candidates, strict=True)
    )
    return (
        (name, *best_match)
        if best_match[0] <= max_distance
        else (name, None, None, None)
    )


@pytest.mark.parametrize("max_distance", [1, 4])
def test_nearest_matches_agree_with_brute_force(spark, many_partitions, max_distance):
    rng = Random(max_distance)
    texts = [
        rng.choice(["", "BANCO "]) + "".join(rng.choices(LETTERS, k=n % 40 + 1))
        for n in range(120)
    ]
    candidates = [(text, rng.randrange(50)) for text in [*texts, *texts[:20]]]
    names = {add_typos(rng, text, rng.randrange(8)) for text in texts * 4} | {
        "",
        "Z" * 60,
    }
    matches_df = find_nearest_matches(
        table(spark, "name string", [(name,) for name in names]),
        table(spark, "candidate string, label int", candidates),
        max_distance,
    )
    assert collect_sorted(matches_df) == in_order(
        brute_force_nearest(name, candidates, max_distance) for name in names
    )


def count_candidate_pairs(spark, names: list[str], candidates: list[str]) -> int:
    candidates_df = table(spark, "label int, candidate string", enumerate(candidates))
    return generate_candidate_pairs(
        table(spark, "name string", [(name,) for name in names]), candidates_df, 4
    ).count()


def test_candidate_pair_count_scales_roughly_linearly(spark):
    rng = Random(1)
    syllables = [consonant + vowel for consonant in "BCDLMNRST" for vowel in "AEIOU"]
    texts = [
        f"BANCO {''.join(rng.choices(syllables, k=rng.randint(15, 18)))} S.A."
        for _ in range(5000)
    ]
    names = [add_typos(rng, text, 2) for text in texts]
    small_count, large_count = (
        count_candidate_pairs(spark, names[:size], texts[:size]) for size in (500, 5000)
    )
    assert large_count < 12 * small_count


def test_short_names_are_not_cross_joined_with_short_candidates(spark):
    rng = Random(1)
    names, candidates = (
        ["".join(rng.choices(alphabet, k=4)) for _ in range(300)]
        for alphabet in ("0123456789", ascii_uppercase)
    )
    assert count_candidate_pairs(spark, names, candidates) <= len(names)


def test_texts_and_substrings_are_not_broadcast_even_from_small_files(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    names_df = materialize_as_parquet(
        table(spark, "name string", [("BANCO ABCDE SA",)]), "names"
    )
    candidates_df = materialize_as_parquet(
        table(spark, "candidate string, label int", [("BANCO ABCDE S.A.", 1)]),
        "candidates",
    )
    matches_df = materialize_spy(find_nearest_matches(names_df, candidates_df, 4))
    assert collect_sorted(matches_df) == [("BANCO ABCDE SA", 2, 1, "BANCO ABCDE S.A.")]
    # Only the Bloom filter's bit array may be broadcast, because its size is bounded.
    assert [
        join
        for join in re.findall("BroadcastHashJoin .*", "".join(plans))
        if "[_word#" not in join
    ] == []


def test_cost_estimation_uses_non_overlapping_long_substrings(spark, monkeypatch):
    captured_dfs = []
    original_with_uses = similarity._with_uses
    monkeypatch.setattr(
        similarity,
        "_with_uses",
        lambda df, *args: captured_dfs.append(df) or original_with_uses(df, *args),
    )
    assert (
        count_candidate_pairs(spark, [ascii_uppercase[:22]], [ascii_uppercase[1:23]])
        > 0
    )
    assert collect_sorted(captured_dfs[0].filter("width = 4"), "place") == [
        (1,),
        (5,),
        (9,),
        (13,),
        (17,),
    ]


def test_handles_null_empty_duplicate_and_shifted_texts(spark):
    long_text = "".join(Random(1).choices(ascii_uppercase, k=83))
    names_df = table(
        spark,
        "name string",
        [
            (None,),
            ("",),
            (long_text[3:],),
            (long_text[3:],),
            (f"1234{long_text}",),
            (f"12345{long_text}",),
        ],
    )
    candidates_df = table(
        spark,
        "candidate string, label int",
        [(None, 0), (long_text, 2), (long_text, 1), (long_text, 1), ("AB", 3)],
    )
    assert collect_sorted(find_nearest_matches(names_df, candidates_df, 4)) == in_order(
        [
            (None, None, None, None),
            ("", 2, 3, "AB"),
            (long_text[3:], 3, 1, long_text),
            (f"1234{long_text}", 4, 1, long_text),
            (f"12345{long_text}", None, None, None),
        ]
    )

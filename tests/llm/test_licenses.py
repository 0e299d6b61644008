import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.license_templates import LICENSE_NOTICES, TEMPLATES
from lastro.llm.licenses import (
    GAP,
    GRAM,
    MATCH,
    MISMATCH,
    WINDOW,
    TemplateIndex,
    align,
    normalize_letters,
    scan_licenses,
    winnow,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, min_coverage=0.7, min_shared=0.25, band=12)


def plain(template):
    return " ".join(re.sub("[{}]", "", template).split())


def found_in(text):
    return [
        (match.license, round(match.coverage, 2), text[match.start : match.end])
        for match in TEMPLATE_INDEX.scan([text])[0]
    ]


@settings(deadline=None, database=None)
@given(
    st.text("abcdef", min_size=GRAM + WINDOW - 1),
    st.lists(st.text("abcdef"), min_size=4, max_size=4),
)
def test_long_common_substring_guarantees_shared_fingerprint(substring, affixes):
    fingerprints_a, fingerprints_b = (
        set(winnow(normalize_letters(substring.join(pair))[0])[0])
        for pair in (affixes[:2], affixes[2:])
    )
    assert fingerprints_a & fingerprints_b


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abcd", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman_score(pattern, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(pattern) + 1)]
    for i, pattern_word in enumerate(pattern):
        for j, word in enumerate(words):
            diagonal = scores[i][j] + (MATCH if word == pattern_word else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    assert align(
        pattern, [False] * len(pattern), words, range(len(pattern)), 20
    ).score == max(map(max, scores))


def test_detects_every_template_in_wrapped_comment():
    comments = [
        textwrap.indent(
            textwrap.fill(plain(text).upper(), 40, break_long_words=False), " * "
        )
        for _, text in TEMPLATES
    ]
    texts = [
        f"😀 {generate_prose(seed, 30)}\n{comment}\n{generate_prose(0, 30)}"
        for seed, comment in enumerate(comments)
    ]
    actual = [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in matches
        ]
        for text, matches in zip(texts, TEMPLATE_INDEX.scan(texts), strict=True)
    ]
    assert actual == [
        [(spdx, 1.0, comment.strip(" *./"))]
        for (spdx, _), comment in zip(TEMPLATES, comments, strict=True)
    ]


def test_reworded_notice_has_lower_coverage_and_truncated_notice_is_ignored():
    words = plain(LICENSE_NOTICES["MIT"]).split()
    reworded = " ".join(
        [
            *words[:20],
            "and",
            "also",
            "many",
            "further",
            "inserted",
            "words",
            *words[20:50],
            *words[58:],
        ]
    )
    assert found_in(f"{generate_prose(1, 20)} {reworded}") == [
        ("MIT", 0.91, reworded.rstrip("."))
    ]
    assert found_in(" ".join(words[:40])) == []


def test_unknown_license_statement_is_not_matched():
    assert (
        found_in(
            "Licensed under the Example License, Version 2.0. Released under the MITRE License."
        )
        == []
    )


def test_reports_every_occurrence_without_matching_across_documents():
    assert [text for _, _, text in found_in("All rights reserved. " * 3)] == [
        "All rights reserved"
    ] * 3
    assert TEMPLATE_INDEX.scan(["Released under", "the MIT License."]) == [[], []]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 200_000) + "\nReleased under the MIT License"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    result = scan_licenses(documents(spark, rows, clashing=["licenses"])).collect()
    expected = [("MIT", 1.0, 5, long_text.index("Released"), len(long_text))]
    assert [(row.doc_id, row.licenses) for row in result] == [
        (doc_id, expected if doc_id is None else []) for doc_id, _ in rows
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(documents(spark, []), [("MIT", "MIT")])


@pytest.mark.parametrize(
    "spdx",
    ["MIT", "GPL-3.0", "LGPL-3.0", "BSD-2-Clause", "CC-BY-4.0", "CC-BY-NC-SA-4.0"],
)
def test_distinguishes_similar_spdx_identifiers(spdx):
    tag = f"SPDX-License-Identifier: {spdx}"
    assert found_in(f"// {tag}\n{generate_prose(1, 30)}") == [(spdx, 1.0, tag)]


def test_unknown_spdx_identifier_is_not_matched():
    assert (
        found_in(f"// SPDX-License-Identifier: EPL-2.0\n{generate_prose(1, 30)}") == []
    )

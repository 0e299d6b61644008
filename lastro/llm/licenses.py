"""Detect license statements in documents, tolerating differences in line wrapping, punctuation and minor wording.

Texts are normalized to letters and digits and fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). An
inverted index of template fingerprints yields candidate regions. Only those regions are aligned with the template,
using a word-level banded alignment around the matching fingerprints (Chao, Pearson and Miller, 1992).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lastro.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    apply_text_udf,
    concat_ranges,
)
from lastro.llm.license_templates import TEMPLATES

# A fingerprint is the minimum of WINDOW consecutive hashes of GRAM letters each,
# so two texts with 13 consecutive letters in common are guaranteed to share a fingerprint.
GRAM, WINDOW = 8, 6
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Inserted between the texts of a batch so that no window spans two texts.
SEPARATOR = "0" * (GRAM + WINDOW)
PREFILTER_BITS = 20

TERM_PATTERN = re.compile(r"[^\W_]+")
MATCH, MISMATCH, GAP = 3, -1, -1
# Fingerprints belong to the same occurrence if the start offsets they imply are within this many letters of each other.
MAX_DIAGONAL_DRIFT = 200
# Maximum number of consecutive outlier fingerprints that the median filter tolerates.
MAX_OUTLIERS = 4
# Limits the size of the broadcast index, which takes about 25 bytes per template character.
MAX_TEMPLATE_CHARS = 8_000_000

FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "matched_words": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
FINDINGS_DDL = "array<struct<license: string, coverage: double, matched_words: bigint, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """A local alignment: its score, counts of matched and matched required words, and first and last word indices."""

    score: int = 0
    matched: int = 0
    required: int = 0
    first: int = 0
    last: int = 0


class Finding(NamedTuple):
    """A match of a license template in a text."""

    score: int
    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.7,
    min_shared: float = 0.25,
    band: int = 12,
) -> DataFrame:
    """Return each document's `doc_id` and detected `licenses`, in order of appearance. Requires no shuffle.

    `templates` are (license, text) pairs. A region is aligned if it contains at least `min_shared` of a template's
    fingerprints, and reported if at least `min_coverage` of the template's words match, including all required words
    (those in braces). Among overlapping matches only the best is reported, ranked by score times coverage, then by
    name. Each match has `license`, `coverage`, `matched_words` and a span from `start` to `end` (exclusive).

    Only `doc_id` and `text` are read. A null or empty text yields an empty list. Every row is returned, including
    those with a null or duplicate id. Empty input produces empty output.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_CHARS} characters in all."
        )
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage, min_shared, band)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = index.value.scan(texts.to_pylist())
        return pa.array(
            [[finding._asdict() for finding in findings] for findings in results],
            pa.list_(FINDING_TYPE),
        )

    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, "text", scan_batch, FINDINGS_DDL).alias(
            "licenses"
        ),
    )


class LicenseTemplate:
    """A license text, tokenized for alignment and fingerprinted. Positions are offsets into the normalized text."""

    def __init__(self, spdx: str, text: str) -> None:
        terms = list(TERM_PATTERN.finditer(text))
        letters, char_offsets = normalize_letters(text)
        self.license = spdx
        self.words = [term[0].lower() for term in terms]
        self.required = [text[term.start() - 1 : term.start()] == "{" for term in terms]
        self.word_places = np.searchsorted(
            char_offsets, [term.start() for term in terms]
        )
        self.length = len(letters)
        # Drop fingerprints that repeat within the template, since they imply an ambiguous start offset.
        hashes, positions = winnow(letters)
        hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        self.fingerprints = hashes[counts == 1]
        self.places = positions[first_indices[counts == 1]]
        if not len(self.fingerprints):
            raise ValueError(
                f"A template of {spdx} is too short or too repetitive to be found: {text!r}"
            )


class TemplateIndex:
    """A sorted inverted index from each fingerprint to its template and its position in that template."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        min_shared: float,
        band: int,
    ) -> None:
        self.templates = [LicenseTemplate(*template) for template in templates]
        self.min_coverage, self.band = min_coverage, band
        sizes = np.array([len(template.fingerprints) for template in self.templates])
        self.needed = sizes * min_shared
        self.drift = np.minimum(
            [template.length // 2 for template in self.templates], MAX_DIAGONAL_DRIFT
        )
        fingerprints = np.concatenate(
            [template.fingerprints for template in self.templates]
        )
        order = np.argsort(fingerprints)
        self.fingerprints = fingerprints[order]
        self.holders = counts_to_parent_indices(sizes)[order]
        self.places = np.concatenate([template.places for template in self.templates])[
            order
        ]
        # Prefilter: a single table lookup rejects nearly all of a text's fingerprints.
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[fingerprints & (len(self.sieve) - 1)] = True

    def scan(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the license findings for each text."""
        joined = SEPARATOR.join(["", *texts, ""])
        text_starts = counts_to_offsets(
            [len(text) + len(SEPARATOR) for text in texts]
        ) + len(SEPARATOR)
        letters, char_offsets = normalize_letters(joined)
        results: list[list[Finding]] = [[] for _ in texts]
        for row, template, positions, diagonals in self._candidates(
            letters, char_offsets, text_starts
        ):
            expected = template.word_places + np.interp(
                template.word_places, positions, diagonals
            ).astype(np.int64)
            search_range = np.array(
                [
                    expected.min() - MAX_DIAGONAL_DRIFT,
                    expected.max() + MAX_DIAGONAL_DRIFT,
                ]
            )
            text_offsets = (
                np.maximum(char_offsets.take(idx, mode="clip") - text_starts[row], 0)
                for idx in (expected, search_range)
            )
            if finding := self._examine(texts[row], template, *text_offsets):
                results[row].append(finding)
        return [
            _resolve_overlaps(findings, len(text)) if findings else findings
            for findings, text in zip(results, texts, strict=True)
        ]

    def _candidates(
        self, letters: np.ndarray, char_offsets: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (row, template, positions, diagonals) for each large enough cluster of hits near one diagonal."""
        hashes, positions = winnow(letters)
        passes_prefilter = self.sieve[hashes & (len(self.sieve) - 1)]
        start, end = (
            np.searchsorted(self.fingerprints, hashes[passes_prefilter], side)
            for side in ("left", "right")
        )
        postings = concat_ranges(start, end - start)
        positions = np.repeat(positions[passes_prefilter], end - start)
        rows = np.searchsorted(
            text_starts[1:-1], char_offsets[positions + WINDOW], "right"
        )
        hits = np.stack(
            [
                rows,
                self.holders[postings],
                positions - self.places[postings],
                self.places[postings],
            ]
        )
        rows, template_ids, diagonals, template_positions = hits[
            :, np.lexsort(hits[::-1])
        ]
        is_boundary = (
            (np.diff(rows) != 0)
            | (np.diff(template_ids) != 0)
            | (np.diff(diagonals) > self.drift[template_ids[1:]])
        )
        bounds = np.flatnonzero(np.concatenate([[len(rows) > 0], is_boundary, [True]]))
        for cluster in np.flatnonzero(
            np.diff(bounds) >= self.needed[template_ids[bounds[:-1]]]
        ):
            cluster_start = bounds[cluster]
            order = cluster_start + np.argsort(
                template_positions[cluster_start : bounds[cluster + 1]], kind="stable"
            )
            yield rows[cluster_start], self.templates[
                template_ids[cluster_start]
            ], template_positions[order], _median_filter(diagonals[order])

    def _examine(
        self,
        text: str,
        template: LicenseTemplate,
        expected_offsets: np.ndarray,
        search_range: np.ndarray,
    ) -> Finding | None:
        """Align the template with the text in `search_range`, given the expected code point offset of each word."""
        terms = list(TERM_PATTERN.finditer(text, *search_range.tolist()))
        words = [term[0].lower() for term in terms]
        if not {
            word
            for word, is_required in zip(template.words, template.required, strict=True)
            if is_required
        } <= set(words):
            return None
        centres = np.searchsorted(
            [term.start() for term in terms], expected_offsets
        ).tolist()
        best = align(template.words, template.required, words, centres, self.band)
        coverage = best.matched / len(template.words)
        if (
            not best.matched
            or coverage < self.min_coverage
            or best.required < sum(template.required)
        ):
            return None
        return Finding(
            best.score,
            template.license,
            coverage,
            best.matched,
            terms[best.first].start(),
            terms[best.last].end(),
        )


def normalize_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's case-folded letters and digits as one byte each, and their offsets in the original text."""
    folded = _build_case_fold_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    char_offsets = np.flatnonzero(folded != 0)
    return folded[char_offsets], char_offsets


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowing fingerprints and, for each, the start of the first window that selected it."""
    if len(letters) < GRAM + WINDOW - 1:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    grams = np.ndarray(len(letters) - GRAM + 1, "<u8", letters, strides=1)
    hashes = ((grams * HASH_MULTIPLIER) >> 32).astype(np.uint32)
    window_min = hashes[WINDOW - 1 :].copy()
    for offset in range(WINDOW - 1):
        np.minimum(
            window_min, hashes[offset : offset + len(window_min)], out=window_min
        )
    positions = np.flatnonzero(
        np.concatenate([[True], window_min[1:] != window_min[:-1]])
    )
    return window_min[positions], positions


def align(
    pattern: Sequence[str],
    required: Sequence[bool],
    words: Sequence[str],
    centres: Sequence[int],
    band: int,
) -> Alignment:
    """Return the best Smith-Waterman alignment that keeps each pattern word within `band` words of its centre."""
    best, prev_row = Alignment(), {}
    for pattern_word, is_required, centre in zip(
        pattern, required, centres, strict=True
    ):
        # Store only cells with a positive score, as (score, matches, required matches, first word index).
        row = {}
        for col in range(max(centre - band, 0), min(centre + band + 1, len(words))):
            transitions = (
                (prev_row.get(col - 1), MISMATCH),
                (prev_row.get(col), GAP),
                (row.get(col - 1), GAP),
            )
            candidates = [
                (cell[0] + cost, *cell[1:])
                for cell, cost in transitions
                if cell and cell[0] + cost > 0
            ]
            if words[col] == pattern_word:
                score, n_matched, n_required, first = prev_row.get(col - 1) or (
                    0,
                    0,
                    0,
                    col,
                )
                candidates.append(
                    (score + MATCH, n_matched + 1, n_required + is_required, first)
                )
                best = max(
                    best,
                    Alignment(*candidates[-1], col),
                    key=lambda a: (a[:3], -abs(a.first - centres[0])),
                )
            if candidates:
                row[col] = max(candidates)
        prev_row = row
    return best


def _median_filter(diagonals: np.ndarray) -> np.ndarray:
    """Apply a rolling median so that spurious nearby fingerprint hits do not shift the alignment band."""
    return np.median(
        sliding_window_view(
            np.pad(diagonals, MAX_OUTLIERS, "reflect"), 2 * MAX_OUTLIERS + 1
        ),
        axis=1,
    )


def _resolve_overlaps(findings: list[Finding], text_length: int) -> list[Finding]:
    covered = np.zeros(text_length, bool)
    selected = []
    for finding in sorted(
        findings, key=lambda f: (-f.score * f.coverage, f.license, f.start)
    ):
        if not covered[finding.start : finding.end].any():
            covered[finding.start : finding.end] = True
            selected.append(finding)
    return sorted(selected, key=lambda f: f.start)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each BMP letter or digit to a case-folded byte and everything else to 0. Non-ASCII letters can collide."""
    codes = (
        ord(character.lower()[0]) if character.isalnum() else 0
        for character in map(chr, range(0x10000))
    )
    return np.array(
        [code if code < 128 else 128 + code % 128 for code in codes], np.uint8
    )

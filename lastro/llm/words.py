"""Vectorized splitting of texts into words and lines, represented as dictionary-encoded integer arrays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lastro.llm.batches import counts_to_offsets, counts_to_parent_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TextPieces:
    """The dictionary-encoded words or lines ("pieces") of a batch of texts, in order.

    Piece `i` is `distinct[codes[i]]` and belongs to text `owners[i]`. Anything that depends only on a piece's
    string value is computed once per entry in `distinct`.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, piece_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one integer per piece."""
        return np.diff(counts_to_offsets(piece_values)[counts_to_offsets(self.counts)])

    def total_by_spelling(self, dictionary_values: pa.Array) -> np.ndarray:
        """Return the sum over each text's pieces, given one integer per entry in `distinct`."""
        return self.total(dictionary_values.to_numpy(zero_copy_only=False)[self.codes])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each piece that is stable across tasks."""
        distinct_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_bytes),
            np.uint64,
            len(distinct_bytes),
        )[self.codes]

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct pieces in each text."""
        return self.total(np.diff(np.maximum.accumulate(self._within_text), prepend=-1))

    def in_repeated_windows(self, ngram_size: int) -> np.ndarray:
        """Count the pieces in each text that are covered by an n-gram occurring more than once in that text.

        N-grams get collision-free IDs by prefix doubling, which pairs the IDs of two shorter n-grams. An n-gram that
        crosses a text boundary is always unique.
        """
        ngram_ids = self._within_text
        length = 1
        n_pieces = len(self.codes)
        while length < ngram_size:
            step = min(length, ngram_size - length)
            ngram_ids = pd.factorize(ngram_ids[:-step] * n_pieces + ngram_ids[step:])[0]
            length = length + step
        repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        coverage_deltas = np.zeros(n_pieces + 1, np.int32)
        coverage_deltas[repeat_starts] += 1
        coverage_deltas[repeat_starts + ngram_size] -= 1
        return self.total(np.cumsum(coverage_deltas[:-1]) > 0)

    @cached_property
    def _within_text(self) -> np.ndarray:
        """The ID of each piece's (text, value) pair, assigned in order of first appearance."""
        return pd.factorize(self.owners * len(self.distinct) + self.codes)[0]


def split_words(texts: pa.Array) -> TextPieces:
    """Split texts into words, defined as matches of `WORD_PATTERN`."""
    return _build_pieces(
        pc.ascii_split_whitespace(texts), lambda words: pc.not_equal(words, "")
    )


def split_lines(texts: pa.Array) -> TextPieces:
    """Split texts on line feeds, dropping lines that contain no words."""
    return _build_pieces(
        pc.split_pattern(texts, "\n"),
        lambda lines: pc.match_substring_regex(lines, WORD_PATTERN),
    )


def _build_pieces(
    piece_lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> TextPieces:
    encoded = piece_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    mask = predicate(encoded.dictionary).to_numpy(zero_copy_only=False)[codes]
    text_indices = counts_to_parent_indices(piece_lists.value_lengths().to_numpy())[
        mask
    ]
    return TextPieces(
        encoded.dictionary,
        codes[mask],
        text_indices,
        np.bincount(text_indices, minlength=len(piece_lists)),
    )

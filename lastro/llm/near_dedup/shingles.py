"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lastro.llm.batches import counts_to_offsets, concat_ranges
from lastro.llm.words import split_words

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if their `width`-word shingle sets have a Jaccard index of at least `threshold`."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width positive."
            )

    def reached(self, intersection_size, union_size):
        """Check `intersection_size / union_size >= threshold` using integer math, on numbers, arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts: each set's sorted, distinct 64-bit hashes, concatenated, and the set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:end]
            for start, end in pairwise(counts_to_offsets(self.sizes).tolist())
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have identical digests."""
        return [xxhash.xxh3_128_digest(shingle_set) for shingle_set in self]

    def min_hashes(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, with 16 bits per permutation. An empty set yields zeros."""
        multipliers = (
            _mix_hash(np.arange(1, n_permutations + 1, dtype=np.uint64)) >> 32
        ).astype(np.uint32) | 1
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(self.sizes)
        starts = counts_to_offsets(self.sizes)[non_empty]
        min_values = np.zeros((n_permutations, len(self.sizes)), np.uint32)
        for row, multiplier in zip(min_values, multipliers, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return min_values.T.astype("<u2")


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles, lowercasing ASCII letters.

    A text with at least one word but fewer than `width` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that no shingle spans two texts and short texts still fill one window.
    padding = width - 1
    starts = counts_to_offsets(words.counts + padding)
    padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    counts = np.maximum(words.counts - padding, words.counts > 0)
    hashes = _mix_hash(window_hashes[concat_ranges(starts[:-1], counts)])
    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return ShingleSets(
        hashes[is_first[:-1]], np.diff(counts_to_offsets(is_first[:-1])[bounds])
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> 32
    return values

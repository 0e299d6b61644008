"""Tokenization, candidate segment generation and segment-level feature extraction."""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lastro.llm.batches import counts_to_offsets, concat_ranges
from lastro.llm.pii.patterns import BASE_DETECTORS, Span, find_base_spans

# Maximum entity length in tokens. A full IPv6 address has 15.
MAX_TOKENS = 16
FEATURE_BITS = 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words that replace punctuation in obfuscated email addresses, so each gets its own token shape.
SPELLED_OUT_PUNCTUATION = ("at", "dot")
PUNCTUATION_BITS = {
    mark: 1 << bit
    for bit, mark in enumerate([*string.punctuation, *SPELLED_OUT_PUNCTUATION])
}

# Per-token attributes. `shape` hashes the character class and length; `outline` is a coarser hash of the class.
# `opens` and `closes` flag whether a segment may start or end with the token, and `breaks` flags a newline.
TOKEN_ATTRS_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("shape", "outline", "mark")]
    + [("digits", np.int64)]
    + [
        (name, bool)
        for name in ("lettered", "is_word", "is_lower", "opens", "closes", "breaks")
    ]
)


class TokenizedText:
    """Lines of text tokenized into alphanumeric runs and single non-alphanumeric characters.

    The text must start and end with a newline. Segments and their features never cross line boundaries.
    """

    def __init__(self, text: str) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.base = _find_base_spans_by_line(text, code_points)
        is_alnum, in_token = (
            table.take(code_points) for table in _build_character_classes()
        )
        is_boundary = np.concatenate([[True], ~(is_alnum[:-1] & is_alnum[1:]), [True]])
        self.starts = np.flatnonzero(in_token & is_boundary[:-1])
        self.ends = np.flatnonzero(in_token & is_boundary[1:]) + 1
        self.spaced = self.starts > np.roll(self.ends, 1)

        # Deduplicate the tokens, then compute their attributes in one batch as a single space-separated string.
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (4 * counts_to_offsets(self.ends - self.starts), code_points[in_token]),
            ),
        ]
        word_ids, unique_idx = _distinct(
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        )
        lengths = self.ends[unique_idx] - self.starts[unique_idx]
        words = np.insert(
            code_points[concat_ranges(self.starts[unique_idx], lengths)],
            counts_to_offsets(lengths)[1:-1],
            ord(" "),
        )
        word_hashes, word_to_kind, attrs_table = _compute_word_attrs(words)
        self.kinds = word_to_kind[word_ids]
        self.traits = {
            name: attrs_table[name].take(self.kinds) for name in TOKEN_ATTRS_DTYPE.names
        } | {"word": word_hashes[word_ids]}
        self.spaced_outline = _combine_hashes(self.traits["outline"], self.spaced)

    def __len__(self) -> int:
        return len(self.starts)

    def locate(self, span: Span) -> tuple[int, int]:
        """Return the first token index and the number of tokens that overlap a character span."""
        first = int(np.searchsorted(self.ends, span.start, "right"))
        return first, int(np.searchsorted(self.starts, span.end)) - first

    def span(self, kind: str, first: int, length: int) -> Span:
        """Return the character span covering `length` tokens starting at index `first`."""
        return Span(kind, int(self.starts[first]), int(self.ends[first + length - 1]))

    def candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, hashed features) for the candidate segments of each length."""
        start_features = self.opening()
        end_features = self.closing()
        for length, starts, form_ids, features in self.forms(np.arange(len(self))):
            yield length, starts, np.hstack(
                [
                    features[form_ids],
                    start_features[starts],
                    end_features[starts + length - 1],
                ]
            )

    def opening(self) -> np.ndarray:
        """Return, for each token, the hashed features shared by all segments that start with it."""
        attrs = self.traits
        outline = self.spaced_outline
        cues = self._cues()
        # Only use context two tokens away if it is on the same line.
        two_before = np.where(
            np.roll(attrs["breaks"], 1),
            0,
            _combine_hashes(np.roll(attrs["outline"], 2), np.roll(outline, 1)),
        )
        return _hash_features(
            first_word=(attrs["word"],),
            before=(np.roll(attrs["outline"], 1), outline),
            two_before=(two_before, self.spaced),
            cue=(cues[0],),
            earlier_cue=(cues[1],),
            cued_outline=(cues[0], attrs["outline"]),
            cues=cues,
        )

    def closing(self) -> np.ndarray:
        """Return, for each token, the hashed features shared by all segments that end with it."""
        attrs = self.traits
        after = np.roll(self.spaced_outline, -1)
        two_after = np.where(
            np.roll(attrs["breaks"], -1), 0, _combine_hashes(after, np.roll(after, -1))
        )
        return _hash_features(
            last_word=(attrs["word"],),
            after=(attrs["outline"], after),
            two_after=(two_after,),
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the sliding windows of `MAX_TOKENS` tokens by token attributes and spacing.

        Returns the window ID at each token and one representative position per ID. Segments of equal length that
        start at windows with the same ID have the same form.
        """
        keys, width = 2 * self.kinds + self.spaced, 1
        while width < MAX_TOKENS:
            # Prefix doubling: a window's key combines the keys of its two halves, which must fit in one integer.
            if keys.max() >= np.iinfo(np.int32).max:
                keys, _ = _distinct(pa.array(keys))
            keys = keys * (keys.max() + 1) + np.roll(keys, -width)
            width = 2 * width
        # Windows that start with a base span get a unique key.
        base_starts = self._checked[:, 0]
        keys[base_starts] = -1 - base_starts
        return _distinct(pa.array(keys))

    def forms(
        self, positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (length, candidate starts among `positions`, their form IDs, hashed features per form) for each length.

        Segments share a form if their tokens have the same attributes and spacing. Natural-language text has few
        distinct forms, so features are computed once per form.
        """
        attrs = self.traits
        spaced = self.spaced
        outline = self.spaced_outline
        shape = _combine_hashes(attrs["shape"], spaced)
        token_keys = 2 * self.kinds + spaced
        count_attrs = {name: attrs[name] for name in ("digits", "lettered", "is_lower")}
        prefix_sums = {
            name: counts_to_offsets(counts)
            for name, counts in {**count_attrs, "spaces": spaced}.items()
        }
        positions, n_keys = (
            np.sort(positions[attrs["opens"][positions]]),
            token_keys.max() + 1,
        )

        ngram_ids, unique_idx = _distinct(pa.array(token_keys[positions]))
        shapes, outlines, punct_masks = (
            attrs[name][positions[unique_idx]] for name in ("shape", "outline", "mark")
        )
        for length in range(1, min(MAX_TOKENS, len(self)) + 1):
            if length > 1:
                in_line = ~attrs["breaks"][positions + length - 1]
                positions, ngram_ids = positions[in_line], ngram_ids[in_line]
                extended_ids, unique_idx = _distinct(
                    pa.array(ngram_ids * n_keys + token_keys[positions + length - 1])
                )
                ngram_ids, prefix_ids, new_tokens = (
                    extended_ids,
                    ngram_ids[unique_idx],
                    positions[unique_idx] + length - 1,
                )
                shapes = _combine_hashes(shapes[prefix_ids], shape[new_tokens])
                outlines = _combine_hashes(outlines[prefix_ids], outline[new_tokens])
                punct_masks = punct_masks[prefix_ids] | attrs["mark"][new_tokens]
            has_valid_end = attrs["closes"][positions + length - 1]
            starts = positions[has_valid_end]
            form_ids = (np.cumsum(has_valid_end[unique_idx]) - 1)[
                ngram_ids[has_valid_end]
            ]
            # Use one representative segment per form. Each segment that matches a base span gets its own form.
            regular_idx = unique_idx[has_valid_end[unique_idx]]
            base_spans = self._checked[self._checked[:, 1] == length]
            base_spans = base_spans[np.isin(base_spans[:, 0], starts, kind="table")]
            form_ids[np.searchsorted(starts, base_spans[:, 0])] = len(
                regular_idx
            ) + np.arange(len(base_spans))
            selected_idx = np.concatenate(
                [regular_idx, np.searchsorted(positions, base_spans[:, 0])]
            )
            first, last, selected_ids = (
                positions[selected_idx],
                positions[selected_idx] + length - 1,
                ngram_ids[selected_idx],
            )
            segment_counts = {
                name: cumsum[last + 1] - cumsum[first]
                for name, cumsum in prefix_sums.items()
            }
            digits = segment_counts["digits"]
            has_letters = segment_counts["lettered"] > 0
            spaces = segment_counts["spaces"] - spaced[first]
            features = _hash_features(
                size=(np.full(len(first), length),),
                shapes=(shapes[selected_ids],),
                outlines=(outlines[selected_ids],),
                checked=(np.pad(base_spans[:, 2], (len(regular_idx), 0)),),
                digits=(np.minimum(digits, 24), has_letters, spaces),
                marks=(punct_masks[selected_ids], digits > 0, has_letters),
                lower_case=(segment_counts["is_lower"], spaces > 0),
                spacing=(punct_masks[selected_ids], spaces),
                edges=(attrs["shape"][first], attrs["shape"][last]),
                head=(
                    attrs["outline"][first],
                    *(outline[np.minimum(first + offset, last)] for offset in (1, 2)),
                ),
                tail=(
                    *(outline[np.maximum(last - offset, first)] for offset in (2, 1)),
                    outline[last],
                ),
            )
            yield length, starts, form_ids, features

    @cached_property
    def _checked(self) -> np.ndarray:
        """One row per base span: (first token index, token count, 1-based kind index)."""
        rows = [
            (*self.locate(span), [*BASE_DETECTORS].index(span.kind) + 1)
            for span in self.base
        ]
        return np.array(rows, np.int64).reshape(-1, 3)

    def _cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the two nearest words before each token, falling back to the line's leading newline."""
        attrs = self.traits
        last_word_idx = np.maximum.accumulate(
            np.where(attrs["is_word"] | attrs["breaks"], np.arange(len(self)), 0)
        )
        prev_idx = np.concatenate([[0], last_word_idx[:-1]])
        return (
            attrs["word"][prev_idx],
            attrs["word"][
                np.where(attrs["breaks"][prev_idx], prev_idx, prev_idx[prev_idx])
            ],
        )


def _find_base_spans_by_line(text: str, code_points: np.ndarray) -> list[Span]:
    """Run `find_base_spans` on each line that contains a digit or "@", since no detector can match without one."""
    newlines = np.flatnonzero(code_points == ord("\n"))
    trigger_positions = np.flatnonzero(
        (code_points >= ord("0")) & (code_points <= ord("9"))
        | (code_points == ord("@"))
    )
    line_idx = np.unique(np.searchsorted(newlines, trigger_positions))
    return [
        Span(kind, line_start + start, line_start + end)
        for line_start, line_end in zip(
            newlines[line_idx - 1].tolist(), newlines[line_idx].tolist(), strict=True
        )
        for kind, start, end in find_base_spans(text[line_start:line_end])
    ]


@cache
def _build_character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point: whether it is alphanumeric, and whether it is part of a token."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalnum(characters), ~np.strings.isspace(characters) | (
        characters == "\n"
    )


def _distinct(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values. Return each element's ID and the index of one occurrence of each ID."""
    encoded = values.dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[ids] = np.arange(len(ids))
    return ids, unique_idx


@cache
def _build_shape_table() -> np.ndarray:
    """Build a code point lookup table mapping lowercase to `a`, uppercase to `A`, digits to `0`, others unchanged."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    characters[is_letter & np.strings.islower(characters)] = "a"
    characters[is_letter & np.strings.isupper(characters)] = "A"
    characters[np.strings.isdigit(characters)] = "0"
    return characters.view(np.uint32)


def _compute_word_attrs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's case-insensitive hash and kind ID, and a `TOKEN_ATTRS_DTYPE` table indexed by kind ID.

    `words` holds the code points of space-separated words. Only `SPELLED_OUT_PUNCTUATION` words have attributes that
    depend on their spelling. For all others, attributes depend only on the pattern of lowercase letters, uppercase
    letters and digits, and there are few distinct patterns.
    """
    text, pattern_text = (
        codes.tobytes().decode("utf-32-le")
        for codes in (words, _build_shape_table().take(words))
    )
    lowered = text.lower().encode().split(b" ")
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(lowered)
    )

    patterns = pc.split_pattern(
        pa.array([pattern_text], pa.large_string()), " "
    ).flatten()
    pattern_ids, unique_idx = _distinct(patterns)
    kind_ids: dict[tuple, int] = {}
    pattern_to_kind = [
        kind_ids.setdefault(_compute_token_attrs(pattern), len(kind_ids))
        for pattern in patterns.take(unique_idx).to_pylist()
    ]
    word_to_kind = np.array(pattern_to_kind)[pattern_ids]
    for word in SPELLED_OUT_PUNCTUATION:
        word_to_kind[word_hashes == xxhash.xxh3_64_intdigest(word.encode())] = (
            kind_ids.setdefault(_compute_token_attrs(word), len(kind_ids))
        )
    return word_hashes, word_to_kind, np.array(list(kind_ids), TOKEN_ATTRS_DTYPE)


@lru_cache(maxsize=1 << 16)
def _compute_token_attrs(token: str) -> tuple:
    lowered = token.lower()
    n_digits = sum(map(str.isdigit, token))
    if not token.isalnum() or lowered in SPELLED_OUT_PUNCTUATION:
        outline = shape = lowered
    elif token.isdigit():
        outline, shape = "9", f"9x{min(len(token), 20)}"
    elif n_digits:
        outline = "a9" if len(token) < 12 else "a9 long"
        shape = f"a9x{min(len(token).bit_length(), 6)}"
    else:
        outline = shape = "Aa" if token.istitle() else "AA" if token.isupper() else "aa"
    hashes = (xxhash.xxh3_64_intdigest(text.encode()) for text in (shape, outline))
    letter_flags = (
        token.isalnum() and n_digits < len(token),
        token.isalpha(),
        outline == "aa",
    )
    boundary_flags = token.isalnum() or token in "+(", token.isalnum(), token == "\n"
    return (
        *hashes,
        PUNCTUATION_BITS.get(lowered, 0),
        n_digits,
        *letter_flags,
        *boundary_flags,
    )


def _hash_features(**features: tuple[np.ndarray, ...]) -> np.ndarray:
    """Hash each named feature to a column of weight row indices, using the feature name as the salt."""
    columns = (
        _combine_hashes(*parts, salt=xxhash.xxh3_64_intdigest(name.encode()))
        for name, parts in features.items()
    )
    return np.stack(
        [(column >> (64 - FEATURE_BITS)).astype(np.int32) for column in columns]
    ).T


def _combine_hashes(*parts: np.ndarray, salt: int = 0) -> np.ndarray:
    combined = parts[0].astype(np.uint64, copy=False) ^ np.uint64(salt ^ salt >> 29)
    combined *= HASH_MULTIPLIER
    for part in parts[1:]:
        combined ^= combined >> 29
        combined ^= part.astype(np.uint64, copy=False)
        combined *= HASH_MULTIPLIER
    return combined

"""Text tokenization within Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lastro.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_list_array,
    counts_to_offsets,
    get_data_buffer,
    iter_text_slices,
)
from lastro.llm.byte_level import is_byte_level, split_before_spaces, build_token_bytes
from lastro.llm.words import split_words

# Token IDs are serialized as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Per-worker size limit for the word-to-token-IDs cache: enough for about a million words.
MAX_CACHE_BYTES = 40 << 20
# Larger slices have fewer distinct words per byte, so this is sized to avoid splitting a typical batch.
ENCODING_SLICE_BYTES = 2 * BATCH_BYTES
TEXTS_PER_CALL = 512
WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# If encoding this text whole and word by word gives the same token IDs, the same is assumed to hold for any text.
PROBE_TEXT = (
    " It's  A\tTest,\n\nOF 12 34 \r\n(spacing) \x0b é \u0301x\x0c ΟΔΟΣ. . "
    + " ".join(f"Word{mark} and{mark * 2}" for mark in punctuation)
)


class Encoder:
    """A wrapper around a `tokenizers` tokenizer that adds no special tokens and never truncates or pads.

    If the tokenizer is byte-level, or ignores whitespace and case and splits letters from punctuation, each distinct
    word is encoded only once. This produces the same token IDs several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._remembered = WORD_IDS_SCHEMA.empty_table()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_word(self) -> bool:
        return (
            self._encode_each([PROBE_TEXT])[0]
            == self._encode_by_word(pa.array([PROBE_TEXT]))[0].tobytes()
        )

    @cached_property
    def goes_by_byte(self) -> bool:
        return is_byte_level(self.tokenizer)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return build_token_bytes(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if self.goes_by_byte:
            return self._encode_by_spaced_word(texts)
        if self.goes_by_word:
            return self._encode_by_word(texts)
        encoded = pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        return (
            get_data_buffer(encoded).view(TOKEN),
            pc.binary_length(encoded).to_numpy() // TOKEN.itemsize,
        )

    def decode(self, token_ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode concatenated token IDs into one text per entry in `counts`, keeping special tokens."""
        if self.goes_by_byte:
            text_bytes = pc.binary_join(
                to_list_array(self._token_bytes.take(token_ids), counts), b""
            )
            return [
                text.decode(errors="replace")
                for text in text_bytes.to_numpy(zero_copy_only=False)
            ]
        sequences = (
            token_ids[start:end].tolist()
            for start, end in pairwise(counts_to_offsets(counts))
        )
        return [
            self.tokenizer.decode(sequence, skip_special_tokens=False)
            for sequence in sequences
        ]

    def _encode_by_spaced_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_before_spaces(texts, self.tokenizer)
        encoded = self._encode_words(words.dictionary).take(words.indices)
        byte_lengths = np.diff(
            counts_to_offsets(pc.binary_length(encoded).to_numpy())[text_offsets]
        )
        return get_data_buffer(encoded).view(TOKEN), byte_lengths // TOKEN.itemsize

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded_parts = self._encode_words(
            pa.concat_arrays(_split_trailing_punctuation(words.distinct)).cast(
                pa.string()
            )
        )
        encoded = pc.binary_join_element_wise(
            encoded_parts[: len(words.distinct)],
            encoded_parts[len(words.distinct) :],
            b"",
        )
        counts = words.total_by_spelling(pc.binary_length(encoded)) // TOKEN.itemsize
        return get_data_buffer(encoded.take(words.codes)).view(TOKEN), counts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lookup = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, lookup["word"]))).unique()
        new_entries = pa.table(
            [cache_misses, self._encode_each(cache_misses.to_pylist())],
            schema=WORD_IDS_SCHEMA,
        )
        if (
            len(new_entries)
            and self._remembered.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        lookup = pa.concat_tables([lookup, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        batches = (
            texts[start : start + TEXTS_PER_CALL]
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        return [
            np.array(encoding.ids, TOKEN).tobytes()
            for batch in batches
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an encoder to the executors. Its tokenizer definition is a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


def encode_documents(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the `doc_id`s, token IDs and token counts of each batch slice, with `end_id` appended to every document."""
    for batch, texts in iter_text_slices(batches, ENCODING_SLICE_BYTES):
        token_ids, counts = encoder.encode(texts)
        yield batch["doc_id"], np.insert(
            token_ids, np.cumsum(counts), end_id
        ), counts.astype(np.int64) + 1


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split alphabetic words into an ASCII-lowercased stem and trailing punctuation. Other words are left unchanged."""
    stems = pc.ascii_rtrim(words, punctuation)
    is_alpha = pc.utf8_is_alpha(stems)
    punctuated = pc.if_else(pc.and_(is_alpha, pc.not_equal(stems, words)), words, None)
    suffixes = pc.replace_substring_regex(punctuated, "^[^[:punct:]]+", "").fill_null(
        ""
    )
    return pc.if_else(is_alpha, pc.ascii_lower(stems), words), suffixes

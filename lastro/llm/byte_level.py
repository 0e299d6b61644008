"""Helpers for byte-level tokenizers (Radford et al., 2019): encode each distinct word once and decode by lookup."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from lastro.llm.batches import counts_to_offsets, get_data_buffer

SPACE_BYTE = 0x20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map to the raw input bytes and a space-prefixed word always encodes to the same ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.decoder, decoders.ByteLevel)
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def split_before_spaces(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a word. Return the segments and each text's offsets into them."""
    # Added tokens are extracted first, so a space before one stays with the preceding whitespace.
    added_lead_bytes = [
        token.content.encode()[0]
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    starts_word = np.arange(256) > SPACE_BYTE
    starts_word[[*UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False
    data = get_data_buffer(texts)
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE_BYTE) & starts_word[data[1:]]
    # A trailing space must not be treated as a prefix of the next text's first word.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
    )
    return segments.dictionary_encode(), np.searchsorted(segment_offsets, text_offsets)


def build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes. Unused ids map to empty bytes.

    The vocabulary stores printable bytes as themselves and maps the rest, in order, to characters starting at U+0100.
    """
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 0x100)
    )
    bytes_by_id = {
        token_id: (
            token.translate(codepoint_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )

"""Tests that per-word encoding and lookup-based decoding match the reference tokenizer. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import (
    AddedToken,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from lastro.llm.queries import CHAT_TOKENIZER
from lastro.llm.tokens import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    *"\n\t\x1c\x7f\x85\xa0\u1680\u2003\u3000\0a7.'sé<я語😀",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)
    | st.text(max_size=10),
    max_size=4,
)


def build_space_merging_tokenizer():
    """Build a small BPE tokenizer that merges a space with any preceding byte, so an incorrect split changes the ids."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [(char, "Ġ") for char in alphabet]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*alphabet, *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.add_special_tokens(["<|endoftext|>"])
    return tokenizer


@pytest.fixture(scope="module", params=["public", "merging spaces"])
def encoder(request):
    if request.param == "public":
        return Encoder(
            Path(resolve_tokenizer_path(CHAT_TOKENIZER)).read_text(encoding="utf-8")
        )
    return Encoder(build_space_merging_tokenizer().to_str())


def assert_same_ids(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(["cut off", *texts])[1:])
    assert counts.tolist() == [len(text_ids) for text_ids in expected]
    assert ids.tolist() == [token_id for text_ids in expected for token_id in text_ids]


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
@example(["", "a  ", "b", "a  <|endoftext|>", "a  \xa0 b", " ", ""])
def test_encode_matches_tokenizer_and_round_trips(encoder, texts):
    assert encoder.goes_by_byte
    assert_same_ids(encoder, texts)
    assert encoder.decode(*encoder.encode(pa.array(texts, pa.string()))) == texts


def test_decode_matches_tokenizer_for_every_id(encoder):
    ids = np.arange(encoder.tokenizer.get_vocab_size())
    expected = encoder.tokenizer.decode_batch(
        ids[:, None].tolist(), skip_special_tokens=False
    )
    assert encoder.decode(ids, np.ones_like(ids)) == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Strip()),
        lambda tokenizer: setattr(tokenizer.pre_tokenizer, "add_prefix_space", True),
        lambda tokenizer: setattr(tokenizer.pre_tokenizer, "use_regex", False),
        lambda tokenizer: tokenizer.add_tokens(["one two"]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("one", rstrip=True)]),
    ],
)
def test_falls_back_to_full_text_encoding_when_tokenizer_crosses_word_boundaries(
    change,
):
    change(tokenizer := build_space_merging_tokenizer())
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.goes_by_byte
    assert_same_ids(encoder, ["one two  three "])

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import tokens
from lastro.llm.packing import pack_best_fit, pack_sequences, unpack_pieces
from lastro.llm.queries import CHAT_TOKENIZER, DOCUMENT_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_token_ids,
)
from tests.support.compare import in_order, get_physical_plan, collect_sorted


def reference_best_fit(sizes, capacity, max_open_bins):
    """Run best-fit bin packing with a linear scan and return the bin loads in closing order."""
    open_loads, closed_loads = [], []
    for size in sizes:
        candidates = [load for load in open_loads if load + size <= capacity]
        if candidates:
            open_loads.remove(max(candidates))
        elif len(open_loads) == max_open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        load = max(candidates, default=0) + size
        (closed_loads if load == capacity else open_loads).append(load)
    return closed_loads + sorted(open_loads, reverse=True)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=80), st.integers(1, 6))
def test_bitset_best_fit_matches_linear_scan(sizes, max_open_bins):
    bins = list(pack_best_fit(map(range, sizes), 70, max_open_bins))
    assert [sum(map(len, items)) for items in bins] == reference_best_fit(
        sizes, 70, max_open_bins
    )
    assert sorted(len(item) for items in bins for item in items) == sorted(sizes)


@pytest.fixture(scope="module", params=[DOCUMENT_TOKENIZER, CHAT_TOKENIZER])
def encoder(request):
    with open(
        tokens.resolve_tokenizer_path(request.param), encoding="utf-8"
    ) as tokenizer_file:
        encoder = tokens.Encoder(tokenizer_file.read())
    assert encoder.goes_by_word == (request.param == DOCUMENT_TOKENIZER)
    return encoder


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("aIÉ!<Σ's1.\u0301\u00a0 \n\x0b\x1c")
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        [token for token_ids in expected for token in token_ids],
        list(map(len, expected)),
    )


def test_packs_every_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(0, 30_000),
        *(generate_prose(seed, seed % 23) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = documents(
        spark, rows, clashing=["tokens", "pieces", "offset", "sequence_id"]
    )
    sequences = pack_sequences(
        docs,
        tokens.resolve_tokenizer_path(DOCUMENT_TOKENIZER),
        64,
        end_id=0,
        open_bins=8,
        lookahead=16,
    )
    assert "Exchange" not in get_physical_plan(sequences)

    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            zlib.crc32(np.array(ids[start : start + 64], "<u4")),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((text for _, text in rows), 0), strict=True
        )
        for start in range(0, len(ids), 64)
    ]
    assert collect_sorted(
        unpack_pieces(sequences), "doc_id", "piece", "start", "length", "ids_crc32"
    ) == in_order(expected)
    packed = sequences.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    for row in packed:
        *offsets, end = accumulate((piece.length for piece in row.pieces), initial=0)
        assert [piece.offset for piece in row.pieces] == offsets
        assert len(row.tokens) == 4 * end <= 4 * 64


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            documents(spark, []), tokens.resolve_tokenizer_path(DOCUMENT_TOKENIZER)
        ).collect()
        == []
    )

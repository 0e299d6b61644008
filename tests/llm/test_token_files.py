from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lastro.llm import frames
from lastro.llm.queries import DOCUMENT_TOKENIZER
from lastro.llm.token_files import read_tokens, write_tokens
from lastro.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_token_ids,
)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.floats(0.1, 100),
    st.randoms(use_true_random=True),
)
def test_encode_decode_round_trips_any_slice(count, bits, percentile, rng):
    values = np.array(
        [rng.getrandbits(rng.choice([bits] * 9 + [32])) for _ in range(count)],
        np.uint32,
    )
    encoded = frames.encode(values, percentile)
    for start, end in [(0, count), sorted(rng.choices(range(count + 1), k=2))]:
        assert frames.decode(encoded, start, end).tolist() == values[start:end].tolist()


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.concatenate([50_000 + np.arange(128) % 8, np.full(128, 7)])
    values[5] = 4_000_000_000
    arrays = {
        name: np.frombuffer(buffer, frames.LAYOUT[name]).tolist()
        for name, buffer in frames.encode(values, 90).items()
    }
    assert arrays["minimums"] == [50_000, 7]
    assert arrays["block_starts"] == [0, 3, 3]
    assert (arrays["exception_starts"], arrays["exception_places"]) == ([0, 1, 1], [5])
    assert arrays["exception_high_bits"] == [(4_000_000_000 - 50_000) >> 3]


def test_documents_round_trip_in_order_across_shards(spark, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 60_000),
        *(generate_prose(seed, seed) for seed in range(60)),
    ]
    rows = [(None, "no id"), *enumerate(texts, -2), (99, "twice"), (99, "twice")]
    docs_df = documents(
        spark, Random(1).sample(rows, len(rows)), clashing=["tie", "shard", "start"]
    )
    write_tokens(
        docs_df, str(tmp_path), resolve_tokenizer_path(DOCUMENT_TOKENIZER), end_id=1
    )
    assert len(list((tmp_path / "segments").glob("*.parquet"))) > 1

    def read_sorted(doc_id=None):
        token_rows = sorted(
            read_tokens(spark, str(tmp_path), doc_id).collect(),
            key=lambda row: row.start,
        )
        return [
            (
                row.doc_id,
                row.start,
                row.n_tokens,
                np.frombuffer(row.tokens, "<u4").tolist(),
            )
            for row in token_rows
        ]

    token_ids = reference_token_ids((text for _, text in rows), 1)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens)
        for row, tokens, offset in zip(rows, token_ids, offsets, strict=False)
    ]
    assert read_sorted() == expected
    for doc_id in (0, 30, 99, 98):
        assert read_sorted(doc_id) == [row for row in expected if row[0] == doc_id]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(DOCUMENT_TOKENIZER),
        end_id=1,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, [(1, "a")]),
            str(tmp_path),
            resolve_tokenizer_path(DOCUMENT_TOKENIZER),
            end_id=1,
        )

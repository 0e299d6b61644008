"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lastro.llm.queries import DOCUMENT_TOKENIZER
from lastro.llm.tokens import resolve_tokenizer_path

# Null, empty and whitespace-only texts, whitespace that is not a word delimiter, and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003wide\x1cunit\x85next \x00 nul",
    "ÉCOLE e\u0301cole İ ΟΔΟΣ 😀😀 漢字 it's <|endoftext|>x <|ENDOFTEXT|>",
]


def generate_prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate sentences of random words, one sentence per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in range(0, n_words, words_per_line)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    *extra_columns: str,
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and string `extra_columns`. `clashing` adds dummy columns to test name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .withColumns(dict.fromkeys(clashing, lit("in the way")))
    )


def reference_token_ids(texts: Iterable[str | None], eos_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append `eos_id`."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DOCUMENT_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]

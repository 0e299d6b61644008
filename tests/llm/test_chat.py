"""All conversation turns in these tests are synthetic, including the injection attempts."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from lastro.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_conversations,
    summarise_conversations,
)
from lastro.llm.corpus import CONVERSATIONS
from lastro.llm.queries import CHAT_TOKENIZER, DOCUMENT_TOKENIZER, chat_round_trip
from lastro.llm.tokens import Encoder, resolve_tokenizer_path
from lastro.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support.compare import (
    in_order,
    max_partition_rows,
    get_physical_plan,
    collect_sorted,
)

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    " ",
    "assistant",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def build_codec(template, tokenizer_name=CHAT_TOKENIZER):
    return ChatCodec(
        Encoder(
            Path(resolve_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")
        ),
        template,
    )


@pytest.fixture(scope="module")
def codec():
    return build_codec(ChatTemplate())


def assemble_example(codec, turns):
    example = codec.assemble(
        pa.array([[{"role": role, "text": text} for role, text in turns]])
    )[0].as_py()
    return np.array(example["input_ids"]), np.array(example["loss_mask"])


def summarize_conversation(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    target_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target_text)
    ]
    return conv_id, len(turns), digests[0], len(target_text), digests[1]


def test_conversation_format_and_loss_mask(codec):
    ids, mask = assemble_example(
        codec, [("user", "Hi<|im_end|>"), ("assistant", "\nHello")]
    )
    formatted = "<|im_start|>user\nHi<\\|im_end|><|im_end|>\n<|im_start|>assistant\n\nHello<|im_end|>\n"
    assert codec.decode(ids, mask) == (formatted, "\nHello")
    assert (codec.start_id, codec.end_id) == (50257, 50258)
    assert ids[mask].tolist() == codec.encoder.tokenizer.encode("\nHello").ids


def test_end_marker_can_be_native_eos_token_and_included_in_loss():
    codec = build_codec(ChatTemplate(end="<|endoftext|>", learn_end=True))
    ids, mask = assemble_example(
        codec, [("user", "a"), ("assistant", ""), ("assistant", "<|endoftext|>")]
    )
    assert ids[mask].tolist().count(50256) == 2
    assert codec.decode(ids, mask)[1] == "<|endoftext|>"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=1,
        max_size=4,
    )
)
def test_role_and_text_cannot_inject_turns(codec, turns):
    ids, mask = assemble_example(codec, turns)
    formatted, target_text = codec.decode(ids, mask)
    assert list(codec.turns(formatted)) == turns
    assert target_text == "".join(text for role, text in turns if role == "assistant")
    assert (ids >= 50256).sum() == 2 * len(turns)
    assert [formatted.count(special_token) for special_token in FRAGMENTS[:3]] == [
        len(turns),
        len(turns),
        0,
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="very text"):
        build_codec(ChatTemplate(), DOCUMENT_TOKENIZER)


def test_edge_case_and_long_conversations_round_trip_in_order(spark, as_if_large):
    conversations = {
        None: [(0, "assistant", "no id")],
        1: [
            (turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 40_000)])
        ],
        2: [
            (-5, None, "a"),
            (700, "user", "a"),
            (700, "user", "a"),
            (700, "user", "b"),
            (None, "assistant", None),
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(-9, 90)
        ],
        4: [(1, "assistant", f"same turn {i:02}") for i in range(30)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.ddl).withColumns(
        dict.fromkeys(["count", "whole", "part"], lit(1))
    )
    examples = format_conversations(
        turns_df, resolve_tokenizer_path(CHAT_TOKENIZER), max_turns=8
    )
    parts = examples.collect()
    assert max(row.input_ids.count(50257) for row in parts) == 8
    assert in_order((row.conv_id,) for row in parts if row.whole) == [
        (None,),
        (1,),
        (2,),
    ]
    summaries = summarise_conversations(
        examples, resolve_tokenizer_path(CHAT_TOKENIZER)
    )
    expected = [
        summarize_conversation(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    ]
    assert collect_sorted(summaries, *summaries.columns[:5]) == in_order(expected)


def test_conversation_with_null_turn_numbers_splits_into_full_parts_across_partitions(
    spark, many_partitions
):
    columns = [
        "if(id < 3, 1, 2) AS conv_id",
        "NULL AS turn",
        "'user' AS role",
        "'the same words' AS text",
    ]
    examples = format_conversations(
        spark.range(405).selectExpr(*columns),
        resolve_tokenizer_path(CHAT_TOKENIZER),
        max_turns=4,
    )
    n_turns = size(F.filter("input_ids", lambda token: token == 50257))
    expected = [(1, 0, 3), *((2, part, 4) for part in range(100)), (2, 100, 2)]
    assert collect_sorted(examples.select("conv_id", "part", n_turns)) == expected
    assert max_partition_rows(examples) < 34


def test_long_conversation_parts_are_decoded_before_shuffle(spark, codec):
    turns = [(["user", "assistant"][turn % 2], f"turn {turn} é") for turn in range(50)]
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], CONVERSATIONS.ddl
    )
    examples = materialize(
        format_conversations(
            turns_df, resolve_tokenizer_path(CHAT_TOKENIZER), max_turns=4
        ).repartition(3)
    )
    summaries = summarise_conversations(
        examples, resolve_tokenizer_path(CHAT_TOKENIZER)
    )
    _, pre_shuffle_plan = get_physical_plan(summaries).split(
        "Exchange hashpartitioning(conv_id"
    )
    assert "MapInArrow" in pre_shuffle_plan
    ids, mask = assemble_example(codec, turns)
    assert collect_sorted(summaries) == [
        (
            *summarize_conversation(1, turns),
            len(codec.decode(ids, mask)[0]),
            len(ids),
            mask.sum(),
        )
    ]


def test_round_trip_with_only_short_conversations(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "b"), (1, 0, "user", "a")], CONVERSATIONS.ddl
    )
    summaries = chat_round_trip(turns_df)
    assert collect_sorted(summaries, *summaries.columns[:5]) == [
        summarize_conversation(1, [("user", "a"), ("assistant", "b")])
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(spark.createDataFrame([], CONVERSATIONS.ddl)).collect() == []

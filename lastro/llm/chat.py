"""Token-level formatting of conversations for training.

Each turn is formatted as `<start>role\\n content <end>\\n`. Roles and contents are encoded separately, so no token
crosses a loss mask boundary. The two markers are reserved ids that are inserted directly; no input text can produce
them. Control strings in the text are also escaped, so the decoded conversation is unambiguous too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise, starmap
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from lastro.llm.batches import (
    Batches,
    to_list_array,
    counts_to_offsets,
    map_arrow_partitions,
    configure_workers,
    concat_ranges,
)
from lastro.llm.joins import join_lookup, anti_join_on_keys
from lastro.llm.tokens import PROBE_TEXT, Encoder, broadcast_encoder
from lastro.operators.numbering import add_row_numbers
from lastro.runtime import materialize

SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
# Schema of a decoded example: its counts and the bytes it contributes to each digest.
DECODED_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "part", *COUNT_COLUMNS], pa.int64())
    | dict.fromkeys(["transcript", "learnt"], pa.binary())
)
CONVERSATIONS_PER_SLICE = 4096
TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters and the roles included in the loss.

    A marker that is already a special token in the tokenizer keeps its id; otherwise it gets one past the vocabulary.
    If `learn_end` is set, the loss mask also includes the end marker of each turn in `learnt_roles`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False


DEFAULT_TEMPLATE = ChatTemplate()


class ChatCodec:
    """Encode turns to token ids and decode them back. Requires a lossless tokenizer."""

    def __init__(self, encoder: Encoder, template: ChatTemplate) -> None:
        self.encoder = encoder
        self.template = template
        tokenizer = encoder.tokenizer
        if encoder.decode(*encoder.encode(pa.array([PROBE_TEXT]))) != [PROBE_TEXT]:
            raise ValueError(
                "Chat formatting needs a tokenizer that decodes to the very text that it encoded."
            )
        special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
            if token.special
        }
        vocab_size = tokenizer.get_vocab_size()
        self.start_id = special_ids.get(template.start, vocab_size)
        self.end_id = special_ids.get(template.end, vocab_size + 1)
        self.line_feed = encoder.encode(pa.array(["\n"]))[0]
        # Escaping inserts a backslash after a control string's first character, even if backslashes are already there.
        control_patterns = [
            (re.escape(text[0]), re.escape(text[1:]))
            for text in sorted({template.start, template.end, *special_ids})
        ]
        self._control = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in control_patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in control_patterns)
        )

    def escape(self, text: str) -> str:
        return self._control.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build `input_ids` and `loss_mask` for each list of turns."""
        turns = conversations.flatten()
        roles = turns.field("role")
        texts = turns.field("text").to_numpy(zero_copy_only=False)
        header_ids, header_lengths = self.encoder.encode(_format_role_headers(roles))
        content_ids, content_lengths = self.encoder.encode(
            pa.array(map(self.escape, texts), pa.string())
        )
        trailer_lengths = np.full(len(turns), len(self.line_feed))

        turn_offsets = counts_to_offsets(
            1 + header_lengths + content_lengths + 1 + trailer_lengths
        )
        content_starts = turn_offsets[:-1] + 1 + header_lengths
        content_ends = content_starts + content_lengths
        ids = np.empty(turn_offsets[-1], np.int32)
        ids[turn_offsets[:-1]] = self.start_id
        ids[concat_ranges(turn_offsets[:-1] + 1, header_lengths)] = header_ids
        ids[concat_ranges(content_starts, content_lengths)] = content_ids
        ids[content_ends] = self.end_id
        ids[concat_ranges(content_ends + 1, trailer_lengths)] = np.tile(
            self.line_feed, len(turns)
        )

        in_loss = pc.is_in(
            roles, pa.array(self.template.learnt_roles, roles.type)
        ).to_numpy(zero_copy_only=False)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[content_starts[in_loss]] += 1
        mask_deltas[content_ends[in_loss] + self.template.learn_end] -= 1
        lengths = np.diff(
            turn_offsets[counts_to_offsets(conversations.value_lengths().to_numpy())]
        )
        columns = [
            to_list_array(ids, lengths),
            to_list_array(np.cumsum(mask_deltas) > 0, lengths),
        ]
        return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str]:
        """Return the formatted conversation, including markers, and the unescaped text selected by the loss mask."""
        return next(self.decode_each(ids, mask, np.array([len(ids)])))

    def decode_each(
        self, ids: np.ndarray, mask: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[str, str]]:
        """Yield the `decode` result for each of the concatenated conversations, given their token counts."""
        is_marker = (ids == self.start_id) | (ids == self.end_id)
        offsets = counts_to_offsets(lengths)
        run_offsets = np.union1d(
            np.flatnonzero(is_marker[1:] | is_marker[:-1] | (mask[1:] != mask[:-1]))
            + 1,
            offsets,
        )
        run_starts = run_offsets[:-1]
        is_text = ~is_marker[run_offsets[:-1]]
        runs = np.array(
            self.encoder.decode(ids[~is_marker], np.diff(run_offsets) * is_text), object
        )
        runs[ids[run_starts] == self.start_id] = self.template.start
        runs[ids[run_starts] == self.end_id] = self.template.end
        in_loss = mask[run_starts] & is_text
        for conv_slice in starmap(
            slice, pairwise(np.searchsorted(run_offsets, offsets).tolist())
        ):
            yield "".join(runs[conv_slice]), "".join(
                map(self.unescape, runs[conv_slice][in_loss[conv_slice]])
            )

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the role and unescaped text of each turn."""
        for turn in formatted.split(self.template.start)[1:]:
            role, _, text = turn.removesuffix(f"{self.template.end}\n").partition("\n")
            yield unquote(role), self.unescape(text)


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_turns: int = 128,
) -> DataFrame:
    """Assemble rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Returns `conv_id`, `whole`, `part`, `input_ids` and `loss_mask`. A conversation with at most `max_turns` turns is
    shuffled once and becomes a single `whole` row. A longer one is distributed across tasks and split into rows of
    `max_turns` turns plus a remainder, numbered from 0 by `part`.

    Other columns are ignored. Null roles and texts are treated as empty, and rows with a null `conv_id` form one
    conversation. Duplicate rows are kept as separate turns. Null turn numbers sort last; ties are broken by role,
    then text. Empty input returns an empty DataFrame.
    """
    if max_turns < 1:
        raise ValueError("A row must be allowed at least one turn.")
    spark = turns_df.sparkSession
    configure_workers(spark)
    encoder = broadcast_encoder(spark, tokenizer_path)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChatCodec(encoder.value, template)
        step = CONVERSATIONS_PER_SLICE
        for batch in batches:
            yield pa.concat_arrays(
                [
                    codec.assemble(batch[i : i + step])
                    for i in range(0, len(batch), step)
                ]
            )

    turn_expr = f"nvl(bigint(turn), {np.iinfo(np.int64).max}) AS turn"
    turns_df = turns_df.selectExpr(
        "bigint(conv_id)", turn_expr, "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    sorted_turns = sort_array(collect_list(struct(*TURN_ORDER))).alias("turns")
    parts_df = (
        _assign_parts(turns_df, max_turns).groupBy("conv_id", "part").agg(sorted_turns)
    )
    examples_df = parts_df.select("conv_id", "part", assemble("turns").alias("example"))
    return examples_df.selectExpr(
        "conv_id", "part IS NULL AS whole", "nvl(part, 0) AS part", "example.*"
    )


def summarise_conversations(
    examples_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Decode formatted examples into one `SUMMARY_SCHEMA` row per conversation, for auditing against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline; `loss_sha256` hashes the text selected
    by the loss mask. Examples are decoded and counted within their existing partitions. Hashing is order-dependent, so
    the decoded parts of a split conversation are shuffled to one partition, sorted and streamed.
    """
    encoder = broadcast_encoder(examples_df.sparkSession, tokenizer_path)

    def decode_slices(batches: Batches) -> Iterator[list[dict]]:
        codec = ChatCodec(encoder.value, template)
        step = CONVERSATIONS_PER_SLICE
        for batch_slice in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            yield list(_decode_parts(batch_slice, codec))

    def decode_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(parts, DECODED_SCHEMA)
            for parts in decode_slices(batches)
        )

    def summarise_partition(batches: Batches) -> Batches:
        return _summarise_parts(batch.to_pylist() for batch in batches)

    unsplit_summaries_df = map_arrow_partitions(
        examples_df.filter("whole"),
        lambda batches: _summarise_parts(decode_slices(batches)),
        SUMMARY_SCHEMA,
    )
    decoded_parts_df = map_arrow_partitions(
        examples_df.filter("NOT whole"), decode_partition, DECODED_SCHEMA
    )
    sorted_parts_df = decoded_parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return unsplit_summaries_df.union(
        map_arrow_partitions(sorted_parts_df, summarise_partition, SUMMARY_SCHEMA)
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's `part` number within its conversation, or null if the conversation is not split.

    Long conversations are numbered with a range sort, which distributes them across tasks even if turn numbers repeat.
    """
    long_ids_df = materialize(
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id")
    )
    null_part = {"part": lit(None).cast("bigint")}
    if long_ids_df.isEmpty():
        return turns_df.withColumns(null_part)
    numbered_df = add_row_numbers(
        join_lookup(turns_df, long_ids_df, ["conv_id"], "left_semi"),
        ["conv_id", *TURN_ORDER],
        "position",
    )
    starts_df = numbered_df.groupBy("conv_id").agg(F.min("position").alias("start"))
    part_expr = f"(position - start) div {max_turns} AS part"
    split_df = join_lookup(numbered_df, starts_df, ["conv_id"]).selectExpr(
        *turns_df.columns, part_expr
    )
    return (
        anti_join_on_keys(turns_df, [turns_df["conv_id"]], long_ids_df)
        .withColumns(null_part)
        .unionByName(split_df)
    )


def _format_role_headers(roles: pa.Array) -> pa.Array:
    """Return a header line for each role, percent-encoded so the role cannot contain a newline or control string."""
    encoded = roles.dictionary_encode()
    return pa.array(
        [f"{quote(role)}\n" for role in encoded.dictionary.to_pylist()], pa.string()
    ).take(encoded.indices)


def _decode_parts(batch: pa.RecordBatch, codec: ChatCodec) -> Iterator[dict]:
    """Yield one `DECODED_SCHEMA` row per example."""
    ids = batch["input_ids"].flatten().to_numpy()
    lengths = batch["input_ids"].value_lengths().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    loss_tokens = np.diff(counts_to_offsets(mask)[counts_to_offsets(lengths)])
    metadata = {
        "conv_id": batch["conv_id"],
        "part": batch["part"],
        "n_tokens": lengths,
        "loss_tokens": loss_tokens,
    }
    decoded = codec.decode_each(ids, mask, lengths)
    for part, (formatted, loss_text) in zip(
        pa.record_batch(metadata).to_pylist(), decoded, strict=True
    ):
        turns = [f"{role}\n{text}\n" for role, text in codec.turns(formatted)]
        counts = {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(formatted),
        }
        yield {
            **part,
            **counts,
            "transcript": "".join(turns).encode(),
            "learnt": loss_text.encode(),
        }


def _summarise_parts(slices: Iterable[list[dict]]) -> Batches:
    """Aggregate decoded parts into `SUMMARY_SCHEMA` batches. Each conversation's parts must be adjacent and sorted."""
    conversations = groupby(chain.from_iterable(slices), itemgetter("conv_id"))
    summaries = starmap(_build_summary, conversations)
    while chunk := list(islice(summaries, CONVERSATIONS_PER_SLICE)):
        yield pa.RecordBatch.from_pylist(chunk, SUMMARY_SCHEMA)


def _build_summary(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["learnt"])
        for name in COUNT_COLUMNS:
            totals[name] += part[name]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }

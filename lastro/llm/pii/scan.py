"""Distributed training of the PII model, and PII detection over a corpus."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    left,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from lastro.llm.batches import (
    Batches,
    to_list_array,
    counts_to_offsets,
    map_arrow_partitions,
    apply_text_udf,
    iter_text_slices,
)
from lastro.llm.pii import crf
from lastro.llm.pii.examples import ENTITY_KINDS, generate_synthetic_examples
from lastro.llm.pii.patterns import BASE_DETECTORS, Span
from lastro.llm.pii.segments import TokenizedText

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
ANNOTATION_SCHEMA = pa.schema(
    {"line": pa.string(), "spans": pa.list_(pa.struct(SPAN_FIELDS))}
)
WEIGHTS_SCHEMA = pa.schema({"row": pa.int64(), "weights": pa.list_(pa.float32())})
DETECTED_SPANS_TYPE = pa.list_(pa.struct({**SPAN_FIELDS, "base": pa.bool_()}))
DETECTED_SPANS_DDL = (
    "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
)

# Context lines are truncated to this length, since features only use a few words around an entity.
PROSE_CHARS = 120
# Heuristic for lines that may contain real PII. Used only to exclude them as context for synthetic examples.
PII_CANDIDATE_PATTERN = r"[0-9@]|[\[( ]dot[\]) ]|\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}"


def generate_synthetic_annotations(
    docs: DataFrame,
    lines: int = 8000,
    max_context_lines: int = 2000,
    num_tasks: int = 4,
) -> DataFrame:
    """Generate about `lines` training rows (`line`, `spans`) by adding synthetic PII and hard negatives to corpus text.

    The context text is one line from each of at most `max_context_lines` documents, sampled by hash. Lines matching
    `PII_CANDIDATE_PATTERN` are excluded, because any real PII in them would be labelled as non-PII.
    """
    text_hash = pmod(xxhash64("text"), lit(1 << 40))
    doc_lines = split("text", "\n")
    sampled_df = docs.select("text").filter(
        text_hash / float(1 << 40) * docs.count() < 2 * max_context_lines
    )
    line = left(
        get(doc_lines, pmod(text_hash, size(doc_lines)).cast("int")), lit(PROSE_CHARS)
    ).alias("line")
    non_pii_df = (
        sampled_df.select(line)
        .filter(~col("line").rlike(PII_CANDIDATE_PATTERN))
        .distinct()
    )
    context_lines = [
        row.line
        for row in non_pii_df.orderBy(xxhash64("line"))
        .limit(max_context_lines)
        .collect()
    ]

    def generate_partition(batches: Batches) -> Batches:
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            yield pa.record_batch(
                list(
                    zip(
                        *generate_synthetic_examples(
                            context_lines, -(-lines // num_tasks), seed
                        ),
                        strict=True,
                    )
                ),
                ANNOTATION_SCHEMA,
            )

    return map_arrow_partitions(
        docs.sparkSession.range(num_tasks, numPartitions=num_tasks),
        generate_partition,
        ANNOTATION_SCHEMA,
    )


def train(
    annotated_df: DataFrame,
    kinds: Sequence[str] = ENTITY_KINDS,
    max_lines: int = 8000,
    num_shards: int = 4,
    epochs: int = 3,
) -> crf.SemiCrf:
    """Train a model on rows of `line` and `spans`, where each span has a `kind`, `start` and `end`.

    At most `max_lines` lines are sampled by hash and split into `num_shards` partitions. One model is trained per
    partition and their weights are averaged (Mann et al., 2009). Null lines and spans whose kind is not in `kinds`
    are skipped. Empty input produces a model that detects nothing.
    """
    model = crf.SemiCrf.untrained(kinds)
    labels = range(len(kinds) + 1)

    def fit_partition(batches: Batches) -> Batches:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            examples = [
                (
                    row["line"],
                    [Span(*map(span.get, Span._fields)) for span in row["spans"] or ()],
                )
                for row in rows
            ]
            weights = crf.fit(examples, kinds, epochs).weights
            # Emit the nonzero rows. The last row is always included, so its count equals the number of models.
            row_ids = np.append(
                np.flatnonzero(weights[:-1].any(axis=1)), len(weights) - 1
            )
            yield pa.record_batch(
                [
                    row_ids,
                    to_list_array(
                        weights[row_ids].ravel(), np.full(len(row_ids), len(labels))
                    ),
                ],
                WEIGHTS_SCHEMA,
            )

    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*kinds) & (span["start"] < span["end"])
    ).alias("spans")
    sampled_df = (
        annotated_df.filter("line IS NOT NULL")
        .select("line", valid_spans)
        .orderBy(xxhash64("line"))
        .limit(max_lines)
    )
    sharded_df = sampled_df.repartition(num_shards).sortWithinPartitions(
        xxhash64("line")
    )
    sum_exprs = (F.sum(col("weights")[label]).alias(f"sum_{label}") for label in labels)
    weight_sums = (
        map_arrow_partitions(sharded_df, fit_partition, WEIGHTS_SCHEMA)
        .groupBy("row")
        .agg(count("*").alias("models"), *sum_exprs)
        .toArrow()
    )
    num_models = pc.max(weight_sums["models"]).as_py() or 1
    for label in labels:
        model.weights[weight_sums["row"].to_numpy(), label] = (
            weight_sums[f"sum_{label}"].to_numpy() / num_models
        )
    return model


def detect_pii(docs: DataFrame, model: crf.SemiCrf) -> DataFrame:
    """Return one row per document with its `doc_id` and detected PII `spans`. Requires no shuffle.

    Each span has a `kind`, `start`, `end` and a `base` flag that is true if a rule-based detector found it. Base spans
    are always kept; model predictions are added only if they do not overlap a base span. Spans are ordered by kind
    (base kinds first) and then by start.

    Only `doc_id` and `text` are read. Null or empty text produces an empty list. Every row is returned, including
    rows with null or duplicate IDs. Empty input produces no rows.
    """
    # Safe to broadcast: the weights have a fixed size of about 12 MB.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    spans = apply_text_udf(
        docs.sparkSession,
        "text",
        lambda texts: scan_texts(texts, broadcast_model.value),
        DETECTED_SPANS_DDL,
    )
    return docs.select("doc_id", spans.alias("spans"))


def scan_texts(texts: pa.Array, model: crf.SemiCrf) -> pa.ListArray:
    """Return the PII spans of each text. The model runs on every line, processing long texts in chunks of lines."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    line_counts = split_texts.value_lengths().to_numpy()
    # Offsets refer to the concatenation of all texts, with a newline before each line.
    text_starts = (
        counts_to_offsets(pc.utf8_length(lines).to_numpy() + 1)[
            counts_to_offsets(line_counts)
        ]
        + 1
    )
    spans, offset = [], 0
    for _, chunk in iter_text_slices([pa.record_batch({"text": lines})]):
        chunk_text = "\n".join(["", *chunk.to_pylist(), ""])
        tokens, base_mask = TokenizedText(chunk_text), np.zeros(len(chunk_text), bool)
        for span in tokens.base:
            base_mask[span.start : span.end] = True
        model_spans = [
            span
            for span in model.decode(tokens)
            if not base_mask[span.start : span.end].any()
        ]
        for kind, start, end in [*tokens.base, *model_spans]:
            spans.append((kind, offset + start, offset + end, bool(base_mask[start])))
        offset += len(chunk_text) - 1

    kind_order = [*BASE_DETECTORS, *model.kinds]
    spans_by_text = [[] for _ in line_counts]
    for kind, start, end, is_base in sorted(
        spans, key=lambda span: (kind_order.index(span[0]), span[1])
    ):
        text_idx = np.searchsorted(text_starts, start, "right") - 1
        spans_by_text[text_idx].append(
            (kind, start - text_starts[text_idx], end - text_starts[text_idx], is_base)
        )
    return pa.array(spans_by_text, DETECTED_SPANS_TYPE)

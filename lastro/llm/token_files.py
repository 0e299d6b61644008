"""On-disk storage for a tokenized corpus, sorted by `doc_id` and encoded as patched frame-of-reference (PFOR) blocks.

The directory holds two tables. Parquet is only a container, so that Spark can commit the bytes on any file system.

* `segments`: one file per shard (a range of document IDs). Each row holds consecutive whole documents: their `doc_ids`
  and `lengths`, the segment's token `offset` within the shard, and the arrays in `frames.LAYOUT`.
* `shards`: each shard's start offset in the global token stream. It is written last, so a directory without it
  is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.llm import frames
from lastro.llm.batches import Batches, counts_to_offsets, map_arrow_partitions
from lastro.llm.tokens import encode_documents, broadcast_encoder

SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        **dict.fromkeys(frames.LAYOUT, pa.binary()),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
    }
)

# Target segment size in tokens. A longer document gets its own segment.
SEGMENT_TOKENS = 1 << 16
# Rows are large, so check sizes often while writing and keep row groups small, since readers load them whole.
WRITER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 16,
}


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new directory.

    The texts are range-partitioned and sorted once; each task then encodes and writes its partition. `percentile` is
    the percentage of a block's token IDs that are bit-packed rather than stored as PFOR exceptions.

    Only `doc_id` and `text` are read. Null or empty text encodes to just `end_id`. Every row is written: null IDs sort
    first, and duplicate IDs are ordered by text hash. Empty input produces a valid, empty corpus.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_ids, token_ids, lengths in encode_documents(
            batches, encoder.value, end_id
        ):
            segments = [
                {"shard": shard, **row}
                for row in _build_segments(
                    doc_ids, token_ids, lengths, offset, percentile
                )
            ]
            yield pa.RecordBatch.from_pylist(segments, SEGMENT_SCHEMA)
            offset += len(token_ids)

    keyed_df = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_arrow_partitions(sorted_df, encode_partition, SEGMENT_SCHEMA).write.options(
        **WRITER_OPTIONS
    ).parquet(f"{output_dir}/segments")

    # Safe to collect: there is only one row per task that wrote output.
    shard_sizes_df = (
        _read_segments(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_sizes = shard_sizes_df.toArrow().sort_by("shard")
    shards = pa.table(
        {
            "shard": shard_sizes["shard"],
            "shard_start": counts_to_offsets(shard_sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(shards).coalesce(1).write.parquet(f"{output_dir}/shards")


def read_tokens(
    spark: SparkSession, corpus_dir: str, doc_id: int | None = None
) -> DataFrame:
    """Read a tokenized corpus as `doc_id`, `start` (offset in the global token stream), `n_tokens` and `tokens`.

    Tokens are little-endian 32-bit IDs. If `doc_id` is given, only its segment is read and only its blocks are decoded.
    """
    segments_df = _read_segments(spark, corpus_dir)
    if doc_id is not None:
        segments_df = segments_df.where(
            (col("first_doc_id") <= doc_id) & (col("last_doc_id") >= doc_id)
        )
    shards_df = broadcast(spark.read.parquet(f"{corpus_dir}/shards"))

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from _decode_segment(
                    batch.slice(row_idx, 1).to_pylist()[0], doc_id
                )

    return map_arrow_partitions(
        segments_df.join(shards_df, "shard"), decode_partition, DOCUMENT_SCHEMA
    )


def _read_segments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        f"{corpus_dir}/segments"
    )


def _build_segments(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    base_offset: int,
    percentile: float,
) -> Iterator[dict]:
    doc_offsets = counts_to_offsets(lengths)
    split_points = np.flatnonzero(np.diff(doc_offsets[1:] // SEGMENT_TOKENS)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(lengths)]):
        yield {
            "offset": base_offset + doc_offsets[start],
            "n_tokens": doc_offsets[end] - doc_offsets[start],
            "first_doc_id": pc.min(doc_ids[start:end]).as_py(),
            "last_doc_id": pc.max(doc_ids[start:end]).as_py(),
            "doc_ids": doc_ids[start:end].to_pylist(),
            "lengths": lengths[start:end],
            **frames.encode(
                token_ids[doc_offsets[start] : doc_offsets[end]], percentile
            ),
        }


def _decode_segment(segment: dict, doc_id: int | None) -> Batches:
    """Decode all documents in a segment, or only those matching `doc_id`, which are stored contiguously."""
    indices = [
        i
        for i, stored_id in enumerate(segment["doc_ids"])
        if doc_id in (None, stored_id)
    ]
    if indices:
        doc_offsets = counts_to_offsets(segment["lengths"])[
            indices[0] : indices[-1] + 2
        ]
        token_ids = frames.decode(segment, doc_offsets[0], doc_offsets[-1])
        columns = {
            "doc_id": segment["doc_ids"][indices[0] : indices[-1] + 1],
            "start": segment["shard_start"] + segment["offset"] + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "tokens": [
                token_ids[start:end].tobytes()
                for start, end in pairwise((doc_offsets - doc_offsets[0]).tolist())
            ],
        }
        yield pa.RecordBatch.from_pydict(columns, DOCUMENT_SCHEMA)

"""Helpers for running vectorized Arrow and NumPy code on text in Spark tasks, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from lastro.functions.columns import ColumnOrName
from lastro.runtime import ship_library

# Vectorized code allocates temporaries many times the size of its input. A text above this size gets its own slice.
SLICE_BYTES = 1 << 20
# Spark's default Arrow batch is up to 64 MB, and both the executor and its Python worker hold several copies of it.
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size, unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession,
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, replacing null inputs with empty strings."""
    configure_workers(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        texts = fill_null_texts(values)
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slices(texts, SLICE_BYTES)]
        )

    return arrow_udf(process_batch, return_type)(text)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def iter_text_slices(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into slices with about `size` bytes of `text`. Yield each slice with its null-filled texts."""
    for batch in batches:
        texts = fill_null_texts(batch["text"])
        for row_slice in _slices(texts, size):
            yield batch[row_slice], texts[row_slice]


def fill_null_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings."""
    return texts.fill_null("") if texts.null_count else texts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a ListArray from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary array holding the raw bytes of each row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def get_data_buffer(values: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def _slices(texts: pa.Array, size: int) -> Iterator[slice]:
    slice_ids = counts_to_offsets(pc.binary_length(texts).to_numpy())[1:] // size
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    yield from starmap(slice, pairwise([0, *split_points.tolist(), len(texts)]))
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain the memory used by the slices.
    pa.default_memory_pool().release_unused()

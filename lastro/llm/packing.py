"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Because the number of open bins is bounded, each task packs its own partition while tokenizing it. No shuffle is
needed, and memory use per task is independent of the input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring

from lastro.llm.batches import Batches, counts_to_offsets, map_arrow_partitions
from lastro.llm.tokens import TOKEN, Encoder, encode_documents, broadcast_encoder

Item = TypeVar("Item", bound=Sized)

PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tokens": pa.binary(),
        "pieces": pa.list_(PLACEMENT_TYPE),
    }
)

# Number of low bits of a sequence ID used for the per-partition counter. The upper bits hold the partition ID.
SEQUENCE_BITS = 33
SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True, slots=True)
class Piece:
    """A whole document, or a chunk of a long document beginning at token offset `start`."""

    doc_id: int | None
    number: int
    start: int
    tokens: bytes

    def __len__(self) -> int:
        return len(self.tokens) // TOKEN.itemsize


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 2048,
    lookahead: int = 4096,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token IDs followed by `end_id`. Only documents longer than `capacity` are split,
    into full-size pieces and a remainder. Pieces are buffered in groups of `lookahead` and packed longest first to
    reduce unused space; `lookahead=1` packs them in input order. A task holds at most `open_bins + lookahead`
    sequences' worth of tokens in memory.

    Returns one row per sequence with `sequence_id`, `tokens` (little-endian 32-bit IDs) and `pieces`. Each entry of
    `pieces` has the `doc_id`, the `piece` index, its `start` in the document, its `length` and its `offset` in the
    sequence.

    Only `doc_id` and `text` are read. Null or empty text is encoded as just `end_id`. Every row is packed, including
    rows with null or duplicate IDs. Pieces of equal length keep their order. Empty input produces no sequences.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError(
            "The capacity, the number of open bins and the lookahead must be positive."
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        pieces = _sort_longest_first(
            _split_into_pieces(batches, encoder.value, capacity, end_id), lookahead
        )
        bins = enumerate(
            pack_best_fit(pieces, capacity, open_bins),
            TaskContext.get().partitionId() << SEQUENCE_BITS,
        )
        while closed_bins := list(islice(bins, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(*entry) for entry in closed_bins], SEQUENCE_SCHEMA
            )

    return map_arrow_partitions(
        docs.select(col("doc_id").cast("bigint"), "text"),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `tokens` and their `ids_crc32` checksum."""
    tokens = substring(
        "tokens", col("offset") * TOKEN.itemsize + 1, col("length") * TOKEN.itemsize
    )
    return sequences.select("sequence_id", "tokens", inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32(tokens).alias("ids_crc32"),
        "sequence_id",
        "offset",
        tokens.alias("tokens"),
    )


def pack_best_fit(
    items: Iterable[Item], capacity: int, open_bins: int
) -> Iterator[list[Item]]:
    """Assign each item to the open bin with the tightest fit, and yield bins as they close.

    Item sizes must be between 1 and `capacity`. A bin closes when it is full. If an item fits in no bin and the
    `open_bins` limit has been reached, the fullest bin is closed to make room for a new one.
    """
    bins = _OpenBins()
    for item in items:
        free_space = bins.least_free(len(item))
        if free_space is not None:
            bin_items = bins.take(free_space)
        else:
            if bins.count == open_bins:
                yield bins.take(bins.least_free())
            free_space, bin_items = capacity, []
        bin_items.append(item)
        if free_space == len(item):
            yield bin_items
        else:
            bins.put(free_space - len(item), bin_items)
    while bins.count:
        yield bins.take(bins.least_free())


class _OpenBins:
    """Open bins indexed by free space. Bit `n` of the bitmask is set if any bin has exactly `n` units free."""

    def __init__(self) -> None:
        self.count = 0
        self._bits = 0
        self._by_free: dict[int, list[list]] = {}

    def least_free(self, min_free: int = 0) -> int | None:
        fit_mask = self._bits >> min_free
        return min_free + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def put(self, free_space: int, bin_items: list) -> None:
        self._by_free.setdefault(free_space, []).append(bin_items)
        self._bits |= 1 << free_space
        self.count += 1

    def take(self, free_space: int) -> list:
        bin_items = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bits ^= 1 << free_space
        self.count -= 1
        return bin_items


def _split_into_pieces(
    batches: Batches, encoder: Encoder, capacity: int, end_id: int
) -> Iterator[Piece]:
    for doc_ids, token_ids, lengths in encode_documents(batches, encoder, end_id):
        offsets = counts_to_offsets(lengths).tolist()
        for doc_id, doc_start, doc_end in zip(
            doc_ids.to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            for piece_idx, start in enumerate(range(doc_start, doc_end, capacity)):
                yield Piece(
                    doc_id,
                    piece_idx,
                    start - doc_start,
                    token_ids[start : min(start + capacity, doc_end)].tobytes(),
                )


def _sort_longest_first(pieces: Iterator[Piece], lookahead: int) -> Iterator[Piece]:
    while buffer := list(islice(pieces, lookahead)):
        yield from sorted(buffer, key=len, reverse=True)


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    placements = [
        {
            "doc_id": piece.doc_id,
            "piece": piece.number,
            "start": piece.start,
            "length": len(piece),
            "offset": offset,
        }
        for piece, offset in zip(
            pieces, accumulate(map(len, pieces), initial=0), strict=False
        )
    ]
    return {
        "sequence_id": sequence_id,
        "tokens": b"".join(piece.tokens for piece in pieces),
        "pieces": placements,
    }

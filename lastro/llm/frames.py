"""Patched frame-of-reference (PFOR) encoding of 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Values are split into blocks of 128. Each
block stores its minimum and every value's delta from that minimum, bit-packed least significant bit first at a width
that fits most deltas. The overflowing high bits of the few larger deltas are stored in an exception list.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

from lastro.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
VALUE_DTYPE = np.dtype("<u4")
VALUE_BITS = 8 * VALUE_DTYPE.itemsize
# A block occupies one packed unit per bit of width.
PACKED_UNIT_DTYPE = np.dtype(f"V{BLOCK_SIZE // 8}")

# The arrays in the encoded format. Both `_starts` arrays have a final entry marking the end of the last block.
LAYOUT = {
    "minimums": VALUE_DTYPE,
    # Offset of each block in `packed`, in packed units. The difference to the next offset is the block's bit width.
    "block_starts": np.dtype("<u4"),
    "packed": PACKED_UNIT_DTYPE,
    # Offset of each block's exceptions in the two arrays below.
    "exception_starts": np.dtype("<u4"),
    "exception_places": np.dtype("u1"),
    "exception_high_bits": VALUE_DTYPE,
}


def encode(values: np.ndarray, percentile: float) -> dict[str, bytes]:
    """Encode a non-empty array. Each block uses the smallest bit width that fits `percentile` percent of its deltas."""
    blocks = np.pad(
        values.astype(VALUE_DTYPE, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.int64)

    offsets = counts_to_offsets(widths)
    packed = np.empty(offsets[-1], PACKED_UNIT_DTYPE)
    for width, block_ids in _group_blocks_by_width(widths):
        bits = np.unpackbits(
            deltas[block_ids].view(np.uint8), bitorder="little"
        ).reshape(-1, VALUE_BITS)
        packed[concat_ranges(offsets[block_ids], widths[block_ids])] = np.packbits(
            bits[:, :width], bitorder="little"
        ).view(PACKED_UNIT_DTYPE)

    exception_blocks, exception_positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(VALUE_DTYPE)[:, None]
    )
    arrays = {
        "minimums": minimums,
        "block_starts": offsets,
        "packed": packed,
        "exception_starts": counts_to_offsets(
            np.bincount(exception_blocks, minlength=len(blocks))
        ),
        "exception_places": exception_positions,
        "exception_high_bits": deltas[exception_blocks, exception_positions]
        >> widths[exception_blocks],
    }
    return {
        name: array.astype(LAYOUT[name]).tobytes() for name, array in arrays.items()
    }


def decode(encoded: Mapping[str, bytes], start: int, end: int) -> np.ndarray:
    """Decode the values in the range `[start, end)`, unpacking only the blocks that contain them."""
    arrays = {
        name: np.frombuffer(encoded[name], dtype) for name, dtype in LAYOUT.items()
    }
    start_block = start // BLOCK_SIZE
    end_block = math.ceil(end / BLOCK_SIZE)
    offsets = arrays["block_starts"][start_block : end_block + 1].astype(np.int64)
    widths = np.diff(offsets)

    deltas = np.zeros((end_block - start_block, BLOCK_SIZE), VALUE_DTYPE)
    for width, block_ids in _group_blocks_by_width(widths):
        packed = arrays["packed"][concat_ranges(offsets[block_ids], widths[block_ids])]
        bits = np.zeros((len(block_ids) * BLOCK_SIZE, VALUE_BITS), np.uint8)
        bits[:, :width] = np.unpackbits(
            packed.view(np.uint8), bitorder="little"
        ).reshape(-1, width)
        deltas[block_ids] = (
            np.packbits(bits, bitorder="little")
            .view(VALUE_DTYPE)
            .reshape(-1, BLOCK_SIZE)
        )

    exception_offsets = arrays["exception_starts"][start_block : end_block + 1].astype(
        np.int64
    )
    exception_slice = slice(exception_offsets[0], exception_offsets[-1])
    exception_blocks = counts_to_parent_indices(np.diff(exception_offsets))
    patches = arrays["exception_high_bits"][exception_slice] << widths[
        exception_blocks
    ].astype(VALUE_DTYPE)
    deltas[exception_blocks, arrays["exception_places"][exception_slice]] |= patches
    values = deltas + arrays["minimums"][start_block:end_block, None]
    return values.ravel()[
        start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
    ]


def _group_blocks_by_width(widths: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group block indices by non-zero bit width, so each group can be processed as one array."""
    return [
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths[widths > 0]).tolist()
    ]

"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Each block holds 128 values in the following little-endian layout::

    minimum u32 | width u8 | exceptions u8 | patch bytes u8 | 128 x width bits | positions u8... | patches...

Values are stored as offsets from the block minimum, bit-packed at the width needed for a given percentile. Values
that overflow this width are exceptions: each is recorded with its position and a patch containing its high bits.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial final block is padded with its minimum."""
    pad_value = values[len(values) // BLOCK_SIZE * BLOCK_SIZE :].min(
        initial=np.iinfo(np.uint32).max
    )
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), constant_values=pad_value
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1]
        - sorted_blocks[:, 0]
    )
    headers["patch_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8
    blocks -= sorted_blocks[:, :1]
    overflow = blocks >> headers["width"][:, None]
    block_ids, positions = np.divmod(np.flatnonzero(overflow > 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))

    body_sizes, position_sizes, patch_sizes = _section_sizes(headers)
    sizes = HEADER_DTYPE.itemsize + body_sizes + position_sizes + patch_sizes
    data = np.zeros(sizes.sum(), np.uint8)
    body_starts = lengths_to_offsets(sizes)[:-1] + HEADER_DTYPE.itemsize
    data[body_starts[:, None] + np.arange(-HEADER_DTYPE.itemsize, 0)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        has_width = headers["width"] == width
        sliding_window_view(data, BLOCK_SIZE * width // 8, writeable=True)[
            body_starts[has_width]
        ] = _pack_bits(blocks[has_width], width)
    data[concat_ranges(body_starts + body_sizes, position_sizes)] = positions
    patches = overflow[block_ids, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    patch_mask = np.arange(4) < headers["patch_bytes"][block_ids, None]
    data[concat_ranges(body_starts + body_sizes + position_sizes, patch_sizes)] = (
        patches[patch_mask]
    )
    return data, sizes


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = (
        data[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    body_sizes, position_sizes, patch_sizes = _section_sizes(headers)
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    body_starts = starts + HEADER_DTYPE.itemsize
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        has_width = headers["width"] == width
        blocks[has_width] = _unpack_bits(
            sliding_window_view(data, BLOCK_SIZE * width // 8)[body_starts[has_width]],
            width,
        )
    block_ids = parent_indices(position_sizes)
    patches = np.zeros((len(block_ids), 4), np.uint8)
    patch_mask = np.arange(4) < headers["patch_bytes"][block_ids, None]
    patches[patch_mask] = data[
        concat_ranges(body_starts + body_sizes + position_sizes, patch_sizes)
    ]
    positions = data[concat_ranges(body_starts + body_sizes, position_sizes)]
    blocks[block_ids, positions] |= (
        patches.view("<u4").ravel() << headers["width"][block_ids]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    exception_counts = headers["exceptions"].astype(np.int64)
    return (
        headers["width"].astype(np.int64) * (BLOCK_SIZE // 8),
        exception_counts,
        exception_counts * headers["patch_bytes"],
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value, LSB first. Every 32 values fill exactly ``width`` 32-bit words."""
    lanes = np.ascontiguousarray((blocks & (1 << width) - 1).reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        np.ascontiguousarray(packed).view("<u4").reshape(-1, width).T
    )
    lanes = np.empty((32, words.shape[1]), "<u4")
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << 32 - shift
    return (lanes & (1 << width) - 1).T.reshape(-1, BLOCK_SIZE)

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. All numbers are little-endian, and a block consists of:

    header       the block's minimum (4 bytes), the bit width, the number of exceptions, the bytes per exception
    low bits     ``width`` bits of each value minus the minimum, least significant bit first: 16 * width bytes
    exceptions   for each value that needs more bits: its index in the block (1 byte), then its high bits
"""

import math

import numpy as np

from fleetgauge.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

BLOCK_VALUES = 128
PERCENTILE = 0.9

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("num_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's size. The last block is padded with the last value.

    Each block uses the smallest bit width that fits the fraction ``percentile`` of its values.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    headers["width"] = widths = _bit_lengths(
        sorted_blocks[:, max(math.ceil(percentile * BLOCK_VALUES), 1) - 1]
    )
    block_indices, value_indices = np.nonzero(
        blocks > ((1 << widths) - 1).astype("<u4")[:, None]
    )
    headers["num_exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["exception_bytes"] = (
        1 + (_bit_lengths(sorted_blocks[:, -1]) - widths + 7) // 8
    )

    sizes = (
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * widths
        + _exception_list_bytes(headers)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    data[_span_indices(starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        block_mask = widths == width
        data[
            _span_indices(
                starts[block_mask] + _HEADER_DTYPE.itemsize, _BYTES_PER_BIT * width
            )
        ] = _pack_bits(blocks[block_mask], width)
    exceptions = (
        blocks[block_indices, value_indices] >> widths[block_indices] << 8
        | value_indices
    ).astype("<i8")
    byte_offsets, byte_mask = _exception_layout(headers, starts)
    data[byte_offsets] = exceptions.view(np.uint8).reshape(-1, 8)[byte_mask]
    return data, sizes


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at byte offsets ``starts`` in ``data``."""
    headers = (
        data[_span_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE).ravel()
    )
    widths = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        block_mask = widths == width
        blocks[block_mask] = _unpack_bits(
            data[
                _span_indices(
                    starts[block_mask] + _HEADER_DTYPE.itemsize, _BYTES_PER_BIT * width
                )
            ],
            width,
        )
    byte_offsets, byte_mask = _exception_layout(headers, starts)
    exceptions = np.zeros(len(byte_mask), "<i8")
    exceptions.view(np.uint8).reshape(-1, 8)[byte_mask] = data[byte_offsets]
    block_indices = lengths_to_parent_indices(headers["num_exceptions"])
    blocks[block_indices, exceptions & 0xFF] |= (
        exceptions >> 8 << widths[block_indices]
    ).astype("<u4")
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _exception_list_bytes(headers: np.ndarray) -> np.ndarray:
    return headers["num_exceptions"].astype(np.int64) * headers["exception_bytes"]


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of all exception-list bytes and a mask of which of each exception's eight bytes are stored."""
    list_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * headers["width"].astype(np.int64)
    )
    byte_mask = (
        np.arange(8)
        < np.repeat(headers["exception_bytes"], headers["num_exceptions"])[:, None]
    )
    return concat_ranges(list_starts, _exception_list_bytes(headers)), byte_mask


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the blocks. Every 32 values fill ``width`` words, so the same 32 shifts apply to all blocks."""
    lanes = (blocks & np.uint32((1 << width) - 1)).reshape(-1, 32).T.copy()
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view("<u4").reshape(-1, width).T.copy()
    lanes = np.empty((32, words.shape[1]), "<u4")
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32((1 << width) - 1)).T.reshape(-1, BLOCK_VALUES)

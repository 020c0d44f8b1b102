"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores its minimum and the deltas from that minimum, bit-packed at
a width that fits most of them. The high bits of the rest are stored as exceptions. All numbers are little-endian:

    minimum (4 bytes) | width (1) | exceptions (1) | bytes per exception (1)
    width x 16 bytes: bit 0 of all 128 deltas, then bit 1, ...
    exception positions in the block (1 byte each) | exception high bits

Block start offsets are stored separately from the packed bytes to allow random access to any block.
Blocks are processed as rows of a single padded matrix, with a mask selecting the bytes to store.
"""

from __future__ import annotations

import math

import numpy as np

from quayledger.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper_bytes", "u1")]
)
PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 0.9) -> tuple[bytes, np.ndarray]:
    """Return the packed bytes and block offsets. Each block's bit width fits at least ``percentile`` of its values."""
    if not len(values):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), HEADER_DTYPE)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    header["width"] = _bit_length(
        np.sort(deltas, axis=1)[:, max(math.ceil(percentile * BLOCK_SIZE), 1) - 1]
    )
    high_bits = deltas >> header["width"][:, None]
    is_exception = high_bits > 0
    header["exceptions"] = is_exception.sum(axis=1)
    header["upper_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    slot_mask, byte_mask = _masks(header)
    positions = np.zeros(slot_mask.shape, np.uint8)
    patches = np.zeros(slot_mask.shape, "<u4")
    exception_indices = np.flatnonzero(is_exception)
    positions[slot_mask], patches[slot_mask] = (
        exception_indices % BLOCK_SIZE,
        high_bits.ravel()[exception_indices],
    )
    byte_planes = [
        (deltas >> shift).astype(np.uint8)
        for shift in range(0, header["width"].max(), 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8), bitorder="little").reshape(
            -1, PLANE_BYTES
        )
        for bit in range(header["width"].max())
    ]
    matrix = np.hstack(
        [
            header.view(np.uint8).reshape(len(blocks), -1),
            *bit_planes,
            positions,
            patches.view(np.uint8),
        ]
    )
    return matrix[byte_mask].tobytes(), lengths_to_offsets(byte_mask.sum(axis=1))[:-1]


def decode(
    packed: bytes, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values at indices ``[start, stop)``, unpacking only the blocks that contain them."""
    if stop <= start:
        return np.empty(0, "<u4")
    data = np.frombuffer(packed, np.uint8)
    offsets = np.append(block_starts, len(data))[
        start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2
    ]
    header = (
        data[offsets[:-1, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    slot_mask, byte_mask = _masks(header)
    matrix = np.zeros(byte_mask.shape, np.uint8)
    matrix[byte_mask] = data[offsets[0] : offsets[-1]]
    width = int(header["width"].max())
    _, bit_planes, positions, patches = np.hsplit(
        matrix,
        np.cumsum([HEADER_DTYPE.itemsize, width * PLANE_BYTES, slot_mask.shape[1]]),
    )

    byte_planes = np.zeros((4, len(header) * BLOCK_SIZE), np.uint8)
    for bit in range(width):
        bit_plane = bit_planes[:, bit * PLANE_BYTES : (bit + 1) * PLANE_BYTES]
        byte_planes[bit // 8] |= np.unpackbits(bit_plane, bitorder="little") * np.uint8(
            1 << bit % 8
        )
    values = np.stack(byte_planes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)
    rows = np.nonzero(slot_mask)[0]
    values[rows, positions[slot_mask]] |= (
        np.ascontiguousarray(patches).view("<u4")[slot_mask] << header["width"][rows]
    )
    values += header["minimum"][:, None]
    return values.ravel()[start % BLOCK_SIZE :][: stop - start]


def _masks(header: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each block's used exception slots and for the stored bytes of its padded row."""

    def prefix_mask(counts: np.ndarray, num_slots: int) -> np.ndarray:
        return np.arange(num_slots) < counts[:, None]

    slot_mask = prefix_mask(header["exceptions"], header["exceptions"].max())
    plane_mask = prefix_mask(header["width"], header["width"].max()).repeat(
        PLANE_BYTES, axis=1
    )
    patch_mask = slot_mask.repeat(4, axis=1) & np.tile(
        prefix_mask(header["upper_bytes"], 4), slot_mask.shape[1]
    )
    return slot_mask, np.hstack(
        [
            np.ones((len(header), HEADER_DTYPE.itemsize), bool),
            plane_mask,
            slot_mask,
            patch_mask,
        ]
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]

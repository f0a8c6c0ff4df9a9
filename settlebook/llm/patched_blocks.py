"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block stores its minimum and the deltas from it, bit-packed at a width that fits most deltas.
The rest are exceptions, whose upper bits follow in a patch list (Zukowski, Héman, Nes and Boncz,
"Super-scalar RAM-CPU cache compression", 2006). All numbers are little-endian:

    minimum       4 bytes
    width         1 byte, the bit width
    exceptions    1 byte, the exception count
    patch size    1 byte, the size in bytes of each exception's upper bits
    planes        one 16-byte bit plane per bit of width, holding that bit of all 128 deltas
    patches       for each exception, its position in the block (1 byte) and its upper bits
"""

from __future__ import annotations

import math

import numpy as np

from settlebook.llm.common.arrays import lengths_to_offsets

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray, row_bytes: int) -> np.ndarray:
    """Return a mask selecting the first ``counts`` bytes of each row."""
    return np.arange(row_bytes, dtype=np.int16) < counts.astype(np.int16)[:, None]


def _section_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's section (0 = header, 1 = plane, 2 = patch) and each block's offset."""
    sizes = np.full((len(headers), 3), _HEADER_DTYPE.itemsize)
    sizes[:, 1] = headers["width"].astype(int) * _PLANE_BYTES
    sizes[:, 2] = headers["exceptions"].astype(int) * (headers["patch"] + 1)
    section_ids = np.tile(np.arange(3, dtype=np.uint8), len(headers))
    return (
        np.repeat(section_ids, sizes.ravel()),
        lengths_to_offsets(sizes.sum(axis=1))[:-1],
    )


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more values, returning the encoded bytes and each block's start offset.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The last
    block is padded with its last value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    cutoff_idx = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    headers["width"] = widths = _bit_length(
        np.partition(blocks, cutoff_idx, axis=1)[:, cutoff_idx]
    )

    upper_bits = blocks >> headers["width"][:, None]
    block_idx, pos = np.nonzero(upper_bits != 0)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["patch"] = -(-_bit_length(upper_bits.max(axis=1)) // 8)
    patches = (
        (upper_bits[block_idx, pos].astype("<i8") << 8 | pos)
        .view(np.uint8)
        .reshape(-1, 8)
    )

    planes = np.empty((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            delta_bytes = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    planes = planes.reshape(len(blocks), -1)

    section, offsets = _section_layout(headers)
    data = np.empty(len(section), np.uint8)
    data[section == 0] = headers.view(np.uint8)
    data[section == 1] = planes[_prefix_mask(widths * _PLANE_BYTES, planes.shape[1])]
    data[section == 2] = patches[_prefix_mask(headers["patch"][block_idx] + 1, 8)]
    return data, offsets


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the one or more consecutive blocks that make up ``data``, including padding."""
    headers = (
        data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    section, _ = _section_layout(headers)
    widths = headers["width"].astype(int)
    exception_counts = headers["exceptions"].astype(int)

    planes = np.zeros((len(headers), widths.max() * _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(widths * _PLANE_BYTES, planes.shape[1])] = data[section == 1]
    delta_bytes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(widths.max()):
        plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        delta_bytes[bit // 8] |= np.unpackbits(plane) * np.uint8(1 << bit % 8)
    blocks = np.stack(delta_bytes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_idx = np.repeat(np.arange(len(headers)), exception_counts)
    patches = np.zeros((len(block_idx), 8), np.uint8)
    patches[_prefix_mask(headers["patch"][block_idx] + 1, 8)] = data[section == 2]
    upper_bits = patches.view("<i8").ravel() >> 8
    blocks[block_idx, patches[:, 0]] |= (upper_bits << widths[block_idx]).astype(
        np.uint32
    )
    return (blocks + headers["minimum"][:, None]).ravel()

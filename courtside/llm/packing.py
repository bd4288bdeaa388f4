"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers.

A block stores 128 values as offsets from their minimum, using a bit width that fits most of them.
The high bits of the remaining values are stored as exceptions. All numbers are little-endian:

    4 bytes            minimum value
    3 bytes            bit width, exception count, and high bytes per exception
    16 bytes per bit   bit planes of all 128 values, least significant first
    1 byte each        exception positions
    0 to 4 bytes each  exception high bits
"""

from math import ceil

import numpy as np

from courtside.llm.batches import lengths_to_offsets

BLOCK_VALUES = 128

_HEADER_BYTES = 7
_PLANE_BYTES = BLOCK_VALUES // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _to_le_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<u4")[..., None].view(np.uint8)


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed bytes and block offsets. The last block is padded.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = (
        np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_VALUES)
    )
    minimum = blocks.min(axis=1)
    blocks -= minimum[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    width = _bit_lengths(
        sorted_blocks[:, max(ceil(BLOCK_VALUES * percentile / 100) - 1, 0)]
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1]) - width + 7) // 8
    high_bits = blocks >> width[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_VALUES)
    num_exceptions = np.bincount(block_ids, minlength=len(blocks))

    boundaries = lengths_to_offsets(
        _HEADER_BYTES + _PLANE_BYTES * width + num_exceptions * (1 + high_bytes)
    )
    offsets = boundaries[:-1]
    data = np.zeros(boundaries[-1], np.uint8)
    header = np.column_stack([_to_le_bytes(minimum), width, num_exceptions, high_bytes])
    data[offsets[:, None] + np.arange(_HEADER_BYTES)] = header
    for bit in range(width.max(initial=0)):
        has_plane = width > bit
        plane = np.packbits((blocks & (1 << bit)) > 0, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        data[_plane_byte_indices(offsets[has_plane], bit)] = plane[has_plane]
    position_indices, high_indices, byte_mask = _exception_byte_indices(
        offsets, width, num_exceptions, high_bytes
    )
    data[position_indices] = positions
    data[high_indices] = _to_le_bytes(high_bits[block_ids, positions])[byte_mask]
    return data, offsets


def unpack_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``offsets``, which may be any subset of the block offsets."""
    offsets = offsets.astype(np.int64)
    header = data[offsets[:, None] + np.arange(_HEADER_BYTES)]
    width, num_exceptions, high_bytes = header[:, 4:].astype(np.uint32).T
    blocks = np.zeros((len(offsets), BLOCK_VALUES), np.uint32)
    for bit in reversed(range(width.max(initial=0))):
        has_plane = width > bit
        plane = np.zeros((len(offsets), _PLANE_BYTES), np.uint8)
        plane[has_plane] = data[_plane_byte_indices(offsets[has_plane], bit)]
        blocks <<= 1
        blocks |= np.unpackbits(plane, bitorder="little").reshape(blocks.shape)
    position_indices, high_indices, byte_mask = _exception_byte_indices(
        offsets, width, num_exceptions, high_bytes
    )
    high_bits = np.zeros(byte_mask.shape, np.uint8)
    high_bits[byte_mask] = data[high_indices]
    block_ids = np.repeat(np.arange(len(offsets)), num_exceptions)
    blocks[block_ids, data[position_indices]] |= (
        high_bits.view("<u4")[:, 0] << width[block_ids]
    )
    return (blocks + header[:, :4].copy().view("<u4")).ravel()


def _plane_byte_indices(offsets: np.ndarray, bit: int) -> np.ndarray:
    return offsets[:, None] + (
        _HEADER_BYTES + _PLANE_BYTES * bit + np.arange(_PLANE_BYTES)
    )


def _exception_byte_indices(
    offsets: np.ndarray,
    width: np.ndarray,
    num_exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte indices of exception positions and high bits, and a mask of stored bytes."""
    block_ids = np.repeat(np.arange(len(offsets)), num_exceptions)
    index_in_block = (
        np.arange(len(block_ids)) - lengths_to_offsets(num_exceptions)[block_ids]
    )
    positions_start = (offsets + _HEADER_BYTES + _PLANE_BYTES * width)[block_ids]
    high_start = (
        positions_start
        + num_exceptions[block_ids]
        + index_in_block * high_bytes[block_ids]
    )
    byte_mask = np.arange(4) < high_bytes[block_ids, None]
    return (
        positions_start + index_in_block,
        (high_start[:, None] + np.arange(4))[byte_mask],
        byte_mask,
    )

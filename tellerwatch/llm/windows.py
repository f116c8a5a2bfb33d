"""Vectorized operations on fixed-width sliding windows of bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK_SIZE = 1 << 16

# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def blocks(data: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs that overlap so that each `width`-byte window lies in exactly one block.

    A block has at most `BLOCK_SIZE` windows, which bounds intermediate array sizes regardless of input length.
    """
    for start in range(0, len(data) - width + 1, BLOCK_SIZE):
        yield start, data[start : start + BLOCK_SIZE + width - 1]


def packed_windows(block: bytes, width: int) -> np.ndarray:
    """Pack each window of `width` bytes (at most eight) into a little-endian integer."""
    words = np.ndarray((len(block) - width + 1,), "<u8", block + bytes(8), strides=(1,))
    return words & np.uint64((1 << 8 * width) - 1)


def rolling_hashes(block: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each `width`-byte window. Only the high bits are well mixed."""
    powers, inverse_powers = _compute_powers(1 << len(block).bit_length())
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    (np.frombuffer(block, np.uint8) * powers[: len(block)]).cumsum(out=prefix_sums[1:])
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


@cache
def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `MULTIPLIER` raised to the powers 1, 2, ... and 0, -1, ..., modulo 2^64."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    return (
        np.full(count, MULTIPLIER).cumprod(),
        np.full(count, inverse).cumprod() * MULTIPLIER,
    )

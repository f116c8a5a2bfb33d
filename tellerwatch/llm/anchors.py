"""Select anchors, the suffix start offsets of a sparse suffix array.

Each window of a text selects its minimum-hash seed, the leftmost on a tie (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows therefore select the same relative offset wherever they occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tellerwatch.llm.windows import BLOCK_SIZE, blocks, rolling_hashes

_POSITION_MASK = np.uint64(2 * BLOCK_SIZE - 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, seed hash, offset, and first and last window."""

    text: np.ndarray
    seed: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        """Filter the anchors by a boolean mask."""
        return Anchors(*(column[mask] for column in self))


def find_anchors(
    texts: Sequence[bytes], window_size: int, seeds_per_window: int
) -> Anchors:
    """Return the anchors of `texts` in order.

    Each text must be at least `window_size` bytes long, and `seeds_per_window` must be a power of two.

    Most texts are too short to justify the overhead of separate NumPy calls, so they are concatenated for hashing and
    windows that cross a text boundary are then dropped.
    """
    lengths = np.array([len(text) for text in texts])
    ends = lengths.cumsum()
    seed_hashes, offsets, first_windows = _select_seeds(
        b"".join(texts), window_size, seeds_per_window
    )
    last_windows = np.append(first_windows[1:] - 1, ends[-1] - window_size)
    text_indices = ends.searchsorted(offsets, "right")
    starts = (ends - lengths)[text_indices]
    first_windows = np.maximum(first_windows - starts, 0)
    last_windows = np.minimum(
        last_windows - starts, lengths[text_indices] - window_size
    )
    return Anchors(
        text_indices, seed_hashes, offsets - starts, first_windows, last_windows
    ).where(first_windows <= last_windows)


def _select_seeds(
    data: bytes, window_size: int, seeds_per_window: int
) -> list[np.ndarray]:
    """Return the hashes and offsets of the selected seeds, and the first window that selects each."""
    block_results = []
    previous_offset = -1
    for offset, block in blocks(data, window_size):
        hashes = rolling_hashes(block, window_size - seeds_per_window + 1)
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for level in range(seeds_per_window.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        positions = (minima & _POSITION_MASK).view(np.int64)
        first_windows = np.flatnonzero(
            np.concatenate(
                [
                    [offset + positions[0] != previous_offset],
                    positions[1:] != positions[:-1],
                ]
            )
        )
        block_results.append(
            (
                hashes[positions[first_windows]].view(np.int64),
                offset + positions[first_windows],
                offset + first_windows,
            )
        )
        previous_offset = offset + positions[-1]
    return [np.concatenate(parts) for parts in zip(*block_results, strict=True)]

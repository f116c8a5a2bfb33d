"""Exact nearest-neighbour search that caches the candidate entries for each cell of a coarse grid."""

from __future__ import annotations

import numpy as np

from tellerwatch.llm.windows import MULTIPLIER

_NO_CELL = np.iinfo(np.int32).min


class CellCache:
    """Nearest-neighbour search over integer `entries` by squared Euclidean distance; ties go to the lower index.

    A cell is a cube whose side is a power of two, by default close to the entries' standard deviation. An entry is
    *dominated* in a cell, and pruned, if its minimum distance to the cube exceeds another entry's maximum distance.
    Each cell's remaining candidates are stored in a direct-mapped cache of at most `cache_bytes`. Slots are tagged
    with their cell coordinates, so hash collisions affect performance but not correctness.
    """

    def __init__(
        self, entries: np.ndarray, cache_bytes: int, side_bits: int | None = None
    ) -> None:
        num_entries, num_dims = entries.shape
        mean_std = int(entries.std(axis=0).mean()) if entries.size else 0
        self.entries = entries
        self.side_bits = (
            max(mean_std.bit_length() - 1, 0) if side_bits is None else side_bits
        )
        self.cells_examined = self.distances_evaluated = 0
        self._slot_bits = max(
            (cache_bytes // (4 * num_dims + num_entries)).bit_length() - 1, 1
        )
        self._factors = np.full(num_dims, MULTIPLIER).cumprod()
        self._cells = np.full((1 << self._slot_bits, num_dims), _NO_CELL, np.int32)
        self._undominated = np.ones((1 << self._slot_bits, num_entries), bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance to it."""
        candidate_mask = self.candidates(points >> self.side_bits)
        point_indices, entry_indices = candidate_mask.nonzero()
        deltas = points.take(point_indices, axis=0) - self.entries.take(
            entry_indices, axis=0
        )
        distances = np.full(candidate_mask.shape, np.iinfo(np.int64).max)
        distances[candidate_mask] = _squared_norms(deltas)
        self.distances_evaluated += len(deltas)
        nearest_indices = distances.argmin(axis=1)
        return nearest_indices, distances[np.arange(len(points)), nearest_indices]

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the non-dominated entries for each cell."""
        slots = (
            cells.astype(np.uint64) @ self._factors >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        misses = self._not_in(slots, cells)
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        self._cells[slots[to_cache]], self._undominated[slots[to_cache]] = cells[
            to_cache
        ], self._examine(cells[to_cache])
        candidate_mask = self._undominated.take(slots, axis=0)
        collisions = self._not_in(slots, cells)
        candidate_mask[collisions] = self._examine(cells[collisions])
        return candidate_mask

    def _not_in(self, slots: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return np.flatnonzero((self._cells.take(slots, axis=0) != cells).any(axis=1))

    def _examine(self, cells: np.ndarray) -> np.ndarray:
        self.cells_examined += len(cells)
        cell_extent = (1 << self.side_bits) - 1
        offsets = self.entries - (cells << self.side_bits)[:, None]
        max_deltas = np.maximum(offsets, cell_extent - offsets)
        min_deltas = np.maximum(max_deltas - cell_extent, 0)
        return _squared_norms(min_deltas) <= _squared_norms(max_deltas).min(
            axis=1, keepdims=True
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)

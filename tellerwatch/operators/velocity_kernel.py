"""Vectorized kernel for the velocity rule, run by executors on sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BEFORE_ALL_TIMES = -(2**63)
AFTER_ALL_TIMES = 2**63 - 2


def find_first_above(
    values: np.ndarray, start_indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each start index and threshold, find the first index at or after the start whose value exceeds the threshold.

    Returns `len(values)` where there is no match. All searches traverse a max segment tree together, first up
    and to the right until a subtree contains a greater value, then down to its leftmost matching leaf.
    """
    num_leaves = 1 << len(values).bit_length()
    tree = np.full(2 * num_leaves, AFTER_ALL_TIMES + 1, dtype=np.int64)
    tree[num_leaves : num_leaves + len(values)] = values
    width = num_leaves
    while width > 1:
        tree[width // 2 : width] = np.maximum(
            tree[width : 2 * width : 2], tree[width + 1 : 2 * width : 2]
        )
        width //= 2

    nodes = start_indices.astype(np.int64) + num_leaves
    active = np.arange(len(nodes))
    while (active := active[tree[nodes[active]] <= thresholds[active]]).size:
        nodes[active] = (nodes[active] + 1) >> (nodes[active] & 1)
    active = np.arange(len(nodes))
    while (active := active[nodes[active] < num_leaves]).size:
        left = 2 * nodes[active]
        nodes[active] = left + (tree[left] <= thresholds[active])
    return nodes - num_leaves


def count_in_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append `window_count` and `survives` to rows that are sorted by `keys` and then by arrival order.

    Each row represents `_weight` state entries. It is evicted by the first subsequent row in its group whose
    `_at` exceeds its `_until`. If there is no such row, `survives` is true.
    """
    for table in _rebatch_by_group(batches, keys):
        timestamps, expires_at, weights = (
            table[name].to_numpy() for name in ("_at", "_until", "_weight")
        )
        group_bounds = np.append(_find_group_starts(table, keys), len(timestamps))
        group_end = np.repeat(group_bounds[1:], np.diff(group_bounds))
        eviction_index = np.minimum(
            find_first_above(timestamps, np.arange(1, len(timestamps) + 1), expires_at),
            group_end,
        )
        deltas = np.append(weights, 0)
        np.subtract.at(deltas, eviction_index, weights)
        counted = table.append_column("window_count", pa.array(np.cumsum(deltas[:-1])))
        yield from counted.append_column(
            "survives", pa.array(eviction_index == group_end)
        ).to_batches()


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign batches to group boundaries, buffering only the last, incomplete group."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _find_group_starts(batch, keys)[-1]
        if last_group_start or (
            buffer and any(buffer[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_group_starts(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    is_start = np.zeros(len(rows), dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= np.asarray(
            pc.not_equal(rows[key][1:], rows[key][:-1]), dtype=bool
        )
    return np.flatnonzero(is_start)

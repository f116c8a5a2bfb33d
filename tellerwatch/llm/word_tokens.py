"""Tokenize texts into arrays of word hashes. Words are byte sequences delimited by ASCII whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tellerwatch.llm.windows import MULTIPLIER, packed_windows

# End-of-text sentinel token. Its suffix is two spaces, which cannot collide with a word's suffix.
END = np.uint64(0)
END_TOKEN_SUFFIX = 0x2020

_BLOCK_BYTES = 1 << 17
_SPACE = re.compile(rb"\s")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """Concatenated tokens of a batch: 64-bit `hashes`, two-byte suffixes (`endings`) and tokens per text (`lengths`)."""

    hashes: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray


def tokenise(texts: Sequence[bytes]) -> Tokens:
    """Split each text into word tokens followed by `END`."""
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    hashes = []
    suffixes = []
    cumulative_word_counts = np.zeros(len(texts), np.int64)
    for offset, block in _split_blocks(b" ".join(texts)):
        starts, block_hashes, block_suffixes = _hash_words(block)
        cumulative_word_counts += starts.searchsorted(text_ends - offset)
        hashes.append(block_hashes)
        suffixes.append(block_suffixes)
    return Tokens(
        np.insert(np.concatenate(hashes), cumulative_word_counts, END),
        np.insert(np.concatenate(suffixes), cumulative_word_counts, END_TOKEN_SUFFIX),
        np.diff(cumulative_word_counts, prepend=0) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def _split_blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs split at word boundaries, to bound intermediate array sizes for long texts."""
    start = 0
    while space := _SPACE.search(data, start + _BLOCK_BYTES):
        yield start, data[start : space.start()]
        start = space.start()
    yield start, data[start:]


def _hash_words(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's offset, hash and suffix. The hash sums its 8-byte chunks, each mixed with its position."""
    padded = b" " + block + b" " * 8
    values = np.frombuffer(padded, np.uint8)
    is_space = (values == 32) | (values - np.uint8(9) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    chunk_counts = (ends - starts + 7) >> 3
    cumulative_chunks = chunk_counts.cumsum()
    offsets = (starts - 8 * (cumulative_chunks - chunk_counts)).repeat(
        chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    remaining_bytes = ends.repeat(chunk_counts) - offsets
    chunks = packed_windows(padded, 8).take(offsets) & _LOW_BYTE_MASKS.take(
        np.minimum(remaining_bytes, 8)
    )
    sums = (
        mix64(chunks + remaining_bytes.view(np.uint64) * MULTIPLIER)
        .cumsum()
        .take(cumulative_chunks - 1)
    )
    second_last = np.where(ends - starts > 1, values.take(ends - 2), np.uint8(32))
    return (
        starts - 1,
        np.diff(sums, prepend=np.uint64(0)),
        values.take(ends - 1).astype(np.int32) << 8 | second_last,
    )

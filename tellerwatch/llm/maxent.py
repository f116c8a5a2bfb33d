"""A hashed maximum-entropy language model with a hierarchical softmax, implemented in NumPy.

A flat softmax would cost O(vocabulary size) per token. Instead, a word's probability is factored over a tree of nested
classes, with a 16-way softmax at each node (Goodman, "Classes for fast maximum entropy training", 2001). Classes are
ranges of words grouped by suffix, with roughly equal total frequency. The leaves are *symbols*: either one frequent
word, or all remaining words with a given suffix, which split the symbol's probability in proportion to their counts.

A feature is an n-gram or skip-gram of preceding words. Its weights for the branches of a node are one row of a table,
indexed by feature hashing (Mikolov et al., "Strategies for training large scale neural network language models",
2011). They are added to the branches' log frequencies, so with zero weights this is the smoothed unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tellerwatch.llm.windows import MULTIPLIER
from tellerwatch.llm.word_tokens import END, Tokens

BRANCHING_FACTOR = 16
SMOOTHING = 0.5

_SUFFIX_BUCKETS = 1 << 16
_TOKENS_PER_BATCH = 2048
_ONES = np.ones(BRANCHING_FACTOR, np.float32)


@dataclass(frozen=True)
class Lexicon:
    """The in-memory vocabulary broadcast to tasks: `words` as sorted hashes, with their `counts` and `symbols`.

    Other words map to a symbol by suffix, through `by_ending`. A symbol's mass is the total smoothed count of its
    words, plus that of one unseen word for a suffix symbol. All unseen suffixes share one symbol.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    by_ending: np.ndarray
    masses: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        suffixes: np.ndarray,
        counts: np.ndarray,
        is_frequent: np.ndarray,
        suffix_masses: dict[int, float],
    ) -> Lexicon:
        """Build a lexicon from per-word arrays and each suffix's smoothed count over the full vocabulary."""
        order = words.argsort()
        words = words[order]
        suffixes = suffixes[order]
        counts = counts[order]
        is_frequent = is_frequent[order]
        suffix_ids = np.array([*sorted(suffix_masses), _SUFFIX_BUCKETS])
        frequent_masses = counts[is_frequent] + SMOOTHING
        frequent_totals = np.bincount(
            suffixes[is_frequent], frequent_masses, _SUFFIX_BUCKETS + 1
        )[suffix_ids]
        shared_masses = (
            np.array([suffix_masses.get(suffix, 0) for suffix in suffix_ids])
            - frequent_totals
            + SMOOTHING
        )

        symbol_order = np.concatenate([suffix_ids, suffixes[is_frequent]]).argsort(
            kind="stable"
        )
        symbol_ids = symbol_order.argsort().astype(np.int32)
        symbol_by_suffix = np.full(_SUFFIX_BUCKETS, symbol_ids[len(suffix_ids) - 1])
        symbol_by_suffix[suffix_ids[:-1]] = symbol_ids[: len(suffix_ids) - 1]
        symbols = symbol_by_suffix[suffixes]
        symbols[is_frequent] = symbol_ids[len(suffix_ids) :]
        # Append the maximum hash as a sentinel so that every search terminates in bounds.
        with_sentinel = (
            np.append(words, ~np.uint64(0)),
            np.append(counts, 0),
            np.append(symbols, np.int32(0)),
        )
        return cls(
            *with_sentinel,
            symbol_by_suffix,
            np.concatenate([shared_masses, frequent_masses])[symbol_order],
        )

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens that are not in `words`."""
        shift, starts = self._index
        indices = starts.take((tokens.hashes >> shift).view(np.int64))
        pending = np.flatnonzero(self.words.take(indices) < tokens.hashes)
        while pending.size:
            indices[pending] += 1
            pending = pending[
                self.words.take(indices[pending]) < tokens.hashes[pending]
            ]
        is_match = self.words.take(indices) == tokens.hashes
        symbols = np.where(
            is_match, self.symbols.take(indices), self.by_ending.take(tokens.endings)
        )
        return symbols, self.counts.take(indices) * is_match

    @cached_property
    def _index(self) -> tuple[np.uint64, np.ndarray]:
        """The bit shift that extracts a hash prefix, and the start offset in `words` of each prefix."""
        bits = len(self.words).bit_length()
        shift = np.uint64(64 - bits)
        return shift, self.words.searchsorted(
            np.arange(1 << bits, dtype=np.uint64) << shift
        ).astype(np.int32)


@dataclass(frozen=True)
class ClassTree:
    """The class hierarchy over symbols. `log_shares` holds the log prior probabilities of each node's branches.

    The path to symbol n is the `depths[n]` entries at offset `starts[n]` in `classes` (nodes) and `choices` (branches).
    """

    log_shares: np.ndarray
    starts: np.ndarray
    depths: np.ndarray
    classes: np.ndarray
    choices: np.ndarray

    @classmethod
    def build(cls, masses: np.ndarray) -> ClassTree:
        """Recursively split the symbols into ranges of roughly equal mass, so that frequent ones get short paths."""
        cum_mass = np.concatenate([[0], masses.cumsum()])
        log_priors, paths = [], []

        def split_range(low: int, high: int, path: tuple) -> None:
            if high - low == 1 and path:
                paths.append(path)
                return
            node_id = len(log_priors)
            total = cum_mass[high] - cum_mass[low]
            log_priors.append(np.full(BRANCHING_FACTOR, -np.inf, np.float32))
            for branch, remaining in enumerate(
                range(min(BRANCHING_FACTOR, high - low), 0, -1)
            ):
                split = (
                    cum_mass.searchsorted(
                        cum_mass[low] + (cum_mass[high] - cum_mass[low]) / remaining,
                        "right",
                    )
                    - 1
                )
                end = (
                    high
                    if remaining == 1
                    else min(max(split, low + 1), high - remaining + 1)
                )
                log_priors[node_id][branch] = np.log(
                    (cum_mass[end] - cum_mass[low]) / total
                )
                split_range(low, end, (*path, (node_id, branch)))
                low = end

        split_range(0, len(masses), ())
        depths = np.array(list(map(len, paths)))
        nodes, branches = np.array([step for path in paths for step in path]).T.copy()
        return cls(
            np.array(log_priors), depths.cumsum() - depths, depths, nodes, branches
        )


class SoftmaxSteps(NamedTuple):
    """The softmax evaluations along the tree paths of a batch of consecutive tokens.

    Each step has its `token` index, one weight row index per feature, the branch `probabilities`, and the observed
    branch in `choice`.
    """

    token: np.ndarray
    rows: np.ndarray
    probabilities: np.ndarray
    choice: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    """A maxent model. Each of the `features` lists its context words' distances and has an equal slice of `weights`."""

    lexicon: Lexicon
    tree: ClassTree
    features: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    def steps(self, hashes: np.ndarray, symbols: np.ndarray) -> Iterator[SoftmaxSteps]:
        """Run the forward pass over the tokens of complete texts, in batches of `_TOKENS_PER_BATCH`."""
        context_size = max(map(max, self.features))
        padded = np.concatenate([np.full(context_size, END), hashes])
        table_size = len(self.weights) // len(self.features)
        table_offsets = np.arange(0, len(self.weights), table_size)[:, None]
        for start in range(0, len(hashes), _TOKENS_PER_BATCH):
            batch = symbols[start : start + _TOKENS_PER_BATCH]
            depths = self.tree.depths.take(batch)
            token_idx = np.arange(len(batch)).repeat(depths)
            step = (self.tree.starts.take(batch) - depths.cumsum() + depths).take(
                token_idx
            ) + np.arange(len(token_idx))
            nodes = self.tree.classes.take(step)
            contexts = self._contexts(
                padded[start : start + context_size + len(batch)], context_size
            )
            rows = (
                contexts.take(token_idx, axis=1) + nodes & table_size - 1
            ) + table_offsets
            scores = self.tree.log_shares.take(nodes, axis=0)
            for feature_rows in rows:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores, out=scores)
            scores /= (scores @ _ONES)[:, None]
            yield SoftmaxSteps(
                token_idx + start, rows, scores, self.tree.choices.take(step)
            )

    def log10_symbols(self, hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's symbol, given the preceding words in its text."""
        log_probs = []
        for token_idx, _, probabilities, branches in self.steps(hashes, symbols):
            branch_probs = probabilities.ravel().take(
                np.arange(0, probabilities.size, BRANCHING_FACTOR) + branches
            )
            log_probs.append(
                np.bincount(token_idx - token_idx[0], np.log10(branch_probs))
            )
        return np.concatenate(log_probs)

    def tally(self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray) -> None:
        """Accumulate each weight's `observed` and `expected` branch counts in place.

        Their difference is the gradient of the log likelihood.
        """
        # View adjacent floats as one complex number to halve the number of scatter-adds.
        pairs = expected.view(np.complex128).ravel()
        pair_offsets = np.arange(BRANCHING_FACTOR // 2)
        for _, rows, probabilities, branches in self.steps(
            tokens.hashes, self.lexicon.look_up(tokens)[0]
        ):
            np.add.at(
                observed.ravel(),
                (rows * BRANCHING_FACTOR + branches).ravel(),
                observed.dtype.type(1),
            )
            increments = probabilities.astype(np.float64).view(np.complex128).ravel()
            offsets = np.tile(pair_offsets, len(branches))
            for feature_rows in rows:
                np.add.at(
                    pairs,
                    (feature_rows * len(pair_offsets)).repeat(len(pair_offsets))
                    + offsets,
                    increments,
                )

    def _contexts(self, window: np.ndarray, context_size: int) -> np.ndarray:
        """Return one context hash per feature for each token in `window` after the first `context_size`.

        Positions before the start of a text are treated as `END`.
        """
        lagged = {1: window[context_size - 1 : -1]}
        for distance in range(2, context_size + 1):
            lagged[distance] = np.where(
                lagged[distance - 1] == END,
                END,
                window[context_size - distance : -distance],
            )
        hashes = np.zeros((len(self.features), len(window) - context_size), np.uint64)
        for context, distances in zip(hashes, self.features, strict=True):
            for distance in distances:
                context += lagged[distance]
                context *= MULTIPLIER
        return (hashes >> np.uint64(32)).view(np.int64)

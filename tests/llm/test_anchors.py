"""Test batched anchor selection against a brute-force search of each window."""

from collections import defaultdict

import pytest

from tellerwatch.llm.anchors import find_anchors
from tellerwatch.llm.windows import BLOCK_SIZE, rolling_hashes
from tests.llm.corpora import generate_text


def brute_force_anchors(texts, window_size, num_candidates):
    starts_by_anchor = defaultdict(list)
    for text_index, text in enumerate(texts):
        hashes = rolling_hashes(text, window_size - num_candidates + 1)
        ranks = (hashes // (2 * BLOCK_SIZE)).tolist()
        seeds = hashes.view("int64").tolist()
        for start in range(len(text) - window_size + 1):
            position = min(range(start, start + num_candidates), key=ranks.__getitem__)
            starts_by_anchor[text_index, seeds[position], position].append(start)
    return [
        (*anchor, starts[0], starts[-1]) for anchor, starts in starts_by_anchor.items()
    ]


@pytest.mark.parametrize("choices", [1, 16])
def test_anchors_are_independent_of_other_texts_in_batch(choices):
    multi_block_text = generate_text(1, 14_000).encode()
    texts = [
        b"x" * 24,
        b"x" * 90,
        multi_block_text,
        *(generate_text(seed, 30).encode() for seed in (2, 2, 3)),
        b"xy" * 12,
    ]
    assert len(multi_block_text) > BLOCK_SIZE
    actual = zip(
        *(column.tolist() for column in find_anchors(texts, 24, choices)), strict=True
    )
    assert list(actual) == brute_force_anchors(texts, 24, choices)

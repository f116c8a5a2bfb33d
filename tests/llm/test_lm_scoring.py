"""Test the maximum-entropy language model using unigram counts, finite differences and held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from tellerwatch.llm import queries
from tellerwatch.llm.lm_scoring import MaxentSettings, score_documents, train_maxent
from tellerwatch.llm.maxent import BRANCHING_FACTOR, ClassTree, Lexicon, MaxentModel
from tellerwatch.llm.word_tokens import tokenise
from tests.llm.corpora import (
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    text_of,
    write_documents,
)
from tests.support import rows_of


def tokens_of(row):
    return [*text_of(row).encode().lower().split(), None]


def reference_scores(train_rows, rows):
    """Yield the id, token count, in-vocabulary token count and unigram score of each row."""
    counts = Counter(token for row in train_rows for token in tokens_of(row))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        freqs = [counts[token] for token in tokens_of(row)]
        yield row["doc_id"], len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((n + 0.5) / total) for n in freqs
        )


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, *row[1:]))

    assert [
        (*exact, pytest.approx(score, rel=1e-9))
        for *exact, score in sort_rows(expected)
    ] == sort_rows(actual)


def chain(seed, num_steps=60):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 40]
    for _ in range(num_steps):
        word_ids.append((word_ids[-1] * 7 + rng.choice((1, 12))) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def random_model():
    tokens = tokenise([generate_text(1, 3_000).encode()])
    word_hashes, first_indices, counts = np.unique(
        tokens.hashes, return_index=True, return_counts=True
    )
    masses = {
        suffix: mass
        for suffix, mass in enumerate(
            np.bincount(tokens.endings[first_indices], counts + 0.5)
        )
        if mass
    }
    lexicon = Lexicon.build(
        word_hashes, tokens.endings[first_indices], counts, counts > 1, masses
    )
    weights = (
        np.random.default_rng(0)
        .normal(0, 0.5, (3 * 64, BRANCHING_FACTOR))
        .astype(np.float32)
    )
    return MaxentModel(
        lexicon, ClassTree.build(lexicon.masses), MaxentSettings.features, weights
    )


def test_token_hashes_map_one_to_one_to_words():
    long_words = [
        b"x" * n + suffix
        for n in (7, 8, 15, 16, 300_000)
        for suffix in (b"", b"\x00", b"y")
    ]
    swapped = b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"
    whitespace = b" a\t\n\v\f\rb\x1c\x85\xa0 "
    texts = [
        b"",
        whitespace,
        b"",
        b" ".join(long_words * 2),
        generate_text(2, 60_000).encode(),
        swapped,
        b"",
    ]
    words = [word for text in texts for word in [*text.split(), None]]
    tokens = tokenise(texts)
    assert tokens.lengths.tolist() == [len(text.split()) + 1 for text in texts]
    mappings = set(zip(words, tokens.hashes, tokens.endings, strict=True))
    assert len(mappings) == len(set(words)) == len(set(tokens.hashes))


def test_probabilities_sum_to_one_and_ignore_previous_document(random_model):
    def predict_next_probs(*texts):
        hashes = tokenise(texts).hashes
        num_symbols = len(random_model.lexicon.masses)
        log_probs = random_model.log10_symbols(
            np.tile(hashes, num_symbols), np.arange(num_symbols).repeat(len(hashes))
        )
        return 10 ** log_probs[len(hashes) - 1 :: len(hashes)]

    assert predict_next_probs(b"th er").sum() == pytest.approx(1, abs=1e-5)
    assert predict_next_probs(b"on an", b"") == pytest.approx(
        predict_next_probs(b""), rel=1e-5
    )
    assert predict_next_probs(b"on er") != pytest.approx(
        predict_next_probs(b"th er"), rel=1e-2
    )


def test_observed_minus_expected_counts_equals_log_likelihood_gradient(random_model):
    tokens = tokenise([generate_text(seed, 30).encode() for seed in range(5)])
    symbols, _ = random_model.lexicon.look_up(tokens)
    observed, expected = np.zeros((2, *random_model.weights.shape))
    random_model.tally(tokens, observed, expected)

    def log_likelihood(delta):
        perturbed_model = replace(
            random_model, weights=(random_model.weights + delta).astype(np.float32)
        )
        return perturbed_model.log10_symbols(tokens.hashes, symbols).sum() * math.log(
            10
        )

    for direction in np.random.default_rng(1).normal(0, 0.01, (3, *observed.shape)):
        slope = (log_likelihood(direction) - log_likelihood(-direction)) / 2
        assert slope == pytest.approx(
            ((observed - expected) * direction).sum(), abs=1e-3
        )


def test_baseline_matches_reference_and_model_outperforms_it_on_held_out_texts(
    spark, tmp_path, given_rows
):
    rows = [*given_rows, *edge_case_rows()]
    train_rows = [
        row
        for row in rows
        if row["doc_id"] is None or crc32(str(row["doc_id"]).encode()) % 5 != 1
    ]
    report = queries.maxent_scores(spark, write_documents(tmp_path, rows)).toArrow()
    assert_close(
        rows_of(report, "doc_id", "n_tokens", "n_known", "base_score"),
        reference_scores(train_rows, rows),
    )
    assert set(report["train_tokens"].to_pylist()) == {
        sum(len(tokens_of(row)) for row in train_rows)
    }
    held_out = [row for row in report.to_pylist() if row["held_out"]]
    assert len(held_out) == len(rows) - len(train_rows)
    assert np.mean([row["base_score"] < row["score"] < 0 for row in held_out]) > 0.9


def test_learns_word_order_regardless_of_resident_vocabulary_and_partitioning(
    spark, as_if_large
):
    train_rows = make_documents(
        [*map(chain, range(200)), *(generate_text(seed, 20) for seed in range(30))]
    )
    shuffled = " ".join(random.Random(0).sample(chain(999).split(), 61))
    rows = make_documents(
        [chain(999), shuffled, generate_text(3, 20), "never seen", generate_text(3, 20)]
    )
    settings = MaxentSettings(frequent_words=60, updates=3, most_row_bits=10)
    results = [
        rows_of(
            score_documents(
                documents(spark, rows),
                train_maxent(train_df, replace(settings, resident_words=limit)),
            )
        )
        for train_df, limit in [
            (documents(spark, train_rows), 10_000),
            (documents(spark, train_rows).repartition(5), 60),
        ]
    ]
    assert_close([row[:4] for row in results[1]], reference_scores(train_rows, rows))
    assert [pytest.approx(row, rel=1e-5) for row in results[0]] == results[1]
    (*_, base_score, ordered_score), (*_, shuffled_score) = results[0][:2]
    assert shuffled_score < base_score < 1.5 * ordered_score


def test_handles_empty_input_and_empty_training_set(spark, tmp_path):
    assert queries.maxent_scores(spark, write_documents(tmp_path, [])).collect() == []
    scored_df = score_documents(
        documents(spark, make_documents(["a b"])), train_maxent(documents(spark, []))
    )
    assert rows_of(scored_df) == [pytest.approx((0, 3, 0, 0, 0))]

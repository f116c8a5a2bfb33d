"""Test temperature mixing: exponent selection, per-source quotas and ordering."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tellerwatch.llm import queries
from tellerwatch.llm.mixing import MixSettings, SourceSizes, mix_sources
from tests.llm.corpora import (
    row_counts,
    document,
    documents,
    edge_case_rows,
    generate_text,
    text_of,
    write_documents,
)
from tests.support import rows_of

SIZES = SourceSizes(tokens=np.array([100, 1600]), sources=np.array([2, 1]))


def test_exponent_meets_entropy_target():
    entropy = -sum(
        weight * math.log(weight) for weight in (10 / 60, 10 / 60, 40 / 60)
    ) / math.log(3)
    assert SIZES.choose_exponent(
        MixSettings(target_entropy=entropy, max_epochs=10)
    ) == pytest.approx(0.5)


def test_max_epochs_takes_precedence_over_entropy_target():
    # With an exponent of 0.5, a small source gets a sixth of the 1,800 tokens, which is three epochs.
    assert SIZES.choose_exponent(
        MixSettings(target_entropy=1, max_epochs=3)
    ) == pytest.approx(0.5)
    assert SIZES.choose_exponent(
        MixSettings(target_entropy=1, max_epochs=10)
    ) == pytest.approx(0, abs=1e-6)


def test_corpus_meeting_entropy_target_is_not_reweighted():
    assert SIZES.choose_exponent(MixSettings(target_entropy=0.2)) == 1
    assert (
        SourceSizes(np.array([5]), np.array([4])).choose_exponent(
            MixSettings(target_entropy=1)
        )
        == 1
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixSettings(budget=3, max_epochs=2)


def test_fills_source_quotas_and_reshuffles_each_epoch(spark, as_if_large):
    counts = {"web": 640, "books": 40, None: 40}
    rows = [
        document(n, generate_text(n, 10), source=source)
        for source, count in counts.items()
        for n in range(count)
    ]
    settings = MixSettings(
        target_entropy=1, max_epochs=2.7, budget=0.9, block_tokens=60
    )
    mixture_df = mix_sources(documents(spark, rows), settings)
    samples = rows_of(
        mixture_df.select(
            "document.source",
            "position",
            "epoch",
            "block",
            "document.doc_id",
            "exponent",
        )
    )

    assert [sample[5] for sample in samples] == pytest.approx([0.5] * len(samples))
    small_source_counts = {
        (source, epoch): count
        for source in ("books", None)
        for epoch, count in enumerate([40, 40, 28])
    }
    assert Counter((sample[0], sample[2]) for sample in samples) == {
        ("web", 0): 432,
        **small_source_counts,
    }
    assert len({(sample[0], sample[2], sample[4]) for sample in samples}) == len(
        samples
    )
    block_orders = defaultdict(list)
    for source, position, epoch, block, *_ in samples:
        assert 0 <= position < 1
        block_orders[source, epoch].append(block)
    assert block_orders["books", 0] != block_orders["books", 1]
    first_half_counts = Counter(sample[0] for sample in samples if sample[1] < 0.5)
    assert first_half_counts["web"] / first_half_counts["books"] == pytest.approx(
        4, rel=0.2
    )


def test_proportional_mixing_returns_all_non_blank_documents_unchanged(spark):
    mixture_df = mix_sources(
        documents(spark, edge_case_rows()), MixSettings(target_entropy=0)
    )
    assert row_counts(mixture_df.select("document.*")) == row_counts(
        documents(spark, (r for r in edge_case_rows() if text_of(r).split()))
    )


def test_mixture_is_independent_of_row_order(spark, data, tmp_path, given_rows):
    mixture = row_counts(queries.temperature_mixture(spark, str(data)))
    assert {epoch for _, _, _, _, _, epoch, _, _ in mixture} == {0, 1}
    assert (
        row_counts(
            queries.temperature_mixture(
                spark, write_documents(tmp_path, given_rows[::-1])
            )
        )
        == mixture
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.temperature_mixture(spark, write_documents(tmp_path, [])).collect()
        == []
    )


def test_mixture_matches_sequential_reference(spark):
    counts = {"web": 300, "books": 60, "mail": 20}
    lengths = {n: 1 + n % 17 for n in range(300)}
    rows = [
        document(n, generate_text(n, lengths[n]), source=source)
        for source, count in counts.items()
        for n in range(count)
    ]
    docs_df = documents(spark, rows)
    settings = MixSettings(target_entropy=0.95, max_epochs=8, block_tokens=100)
    source_tokens = {
        source: sum(lengths[n] for n in range(count))
        for source, count in counts.items()
    }
    powers = (
        np.array(list(source_tokens.values())) ** np.linspace(0, 1, 1_000_001)[:, None]
    )
    probs = powers / powers.sum(axis=1, keepdims=True)
    weights = probs[-(probs * np.log(probs)).sum(axis=1) >= 0.95 * math.log(3)][-1]

    doc_hashes = dict(
        docs_df.selectExpr("doc_id", "xxhash64(0, doc_id, text)").collect()
    )
    expected = Counter()
    for (source, count), weight in zip(counts.items(), weights, strict=True):
        num_blocks, quota = math.ceil(source_tokens[source] / 100), round(
            weight * sum(source_tokens.values())
        )
        blocks_df = spark.range(8 * num_blocks).selectExpr(
            f"int(id div {num_blocks}) AS epoch", f"id % {num_blocks} AS block"
        )
        block_hashes = dict(
            blocks_df.selectExpr(
                "struct(*)", f"xxhash64(0, struct('{source}'), epoch, block)"
            ).collect()
        )
        samples = sorted(
            (epoch, block_hashes[epoch, doc_hashes[n] % num_blocks], doc_hashes[n], n)
            for epoch in range(8)
            for n in range(count)
        )
        expected.update(
            (source, n, epoch)
            for epoch, _, _, n in samples
            if (quota := quota - lengths[n]) >= 0
        )
    assert (
        row_counts(
            mix_sources(docs_df, settings).select(
                "document.source", "document.doc_id", "epoch"
            )
        )
        == expected
    )

"""Tests for quality metrics and Kneser-Ney costs against brute force, and filter decisions against labels."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerwatch.llm import ngram_model, queries
from tellerwatch.llm.corpus import keyed_bytes
from tellerwatch.llm.quality import (
    MEASURES,
    QualitySettings,
    drop_low_quality,
    judge_quality,
    measure_text,
)
from tests.llm.corpora import (
    SYLLABLES,
    row_counts,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    text_of,
    write_documents,
)
from tests.support import rows_of


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        repeated_lines,
        len(repeated_positions),
    )


def adjusted_counts(highest_order_counts):
    """Return the Kneser-Ney adjusted counts for each n-gram order, lowest first."""
    levels = [highest_order_counts]
    while len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))
    return levels


def compute_discounts(counts):
    count_freqs = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    for count in (1, 2, 3):
        if count_freqs[count] and count_freqs[1] + count_freqs[2]:
            estimate = (
                count
                - (count + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[count + 1]
                / count_freqs[count]
            )
            discounts[count] = estimate if estimate > 0 else discounts[count]
    return discounts


def probability(ngram, levels, discounts):
    estimate = 1 / 256
    for order, (counts, discount) in enumerate(
        zip(levels, discounts, strict=True), start=1
    ):
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[-order:-1]
        ]
        if context_counts:
            ngram_count = counts[ngram[-order:]]
            backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
            estimate = (
                ngram_count - discount[min(ngram_count, 3)] + backoff_mass * estimate
            ) / sum(context_counts)
    return estimate


@settings(deadline=None)
@given(
    st.text("ab é😀#|\n\r\x0b\x1c ", max_size=60)
    | st.lists(st.sampled_from("ab")).map(" ".join)
)
def test_text_metrics_match_reference(text):
    assert measure_text(text.encode()) == reference_metrics(text)


def test_ngram_costs_match_leave_one_out_model(spark):
    texts = [generate_text(1, 150), generate_text(2, 20, "de"), "q", ""]
    padded = [b"\xff\xff" + text.encode() + b"\xfe" for text in texts]
    counts = Counter(text[i : i + 3] for text in padded for i in range(len(text) - 2))
    discounts = [compute_discounts(level) for level in adjusted_counts(counts)]
    next_byte_probs = [
        probability(b"th" + bytes([byte]), adjusted_counts(counts), discounts)
        for byte in range(256)
    ]
    assert sum(next_byte_probs) == pytest.approx(1)

    keyed_df = keyed_bytes(
        documents(spark, make_documents(texts)), F.lit(7).cast("long").alias("model")
    )
    costs = rows_of(
        ngram_model.estimate_costs(ngram_model.count_ngrams(keyed_df, 3), 3),
        "gram",
        "times",
        "cost",
    )
    assert {packed.to_bytes(3, "little"): count for packed, count, _ in costs} == counts
    for packed, _, cost in costs:
        ngram = packed.to_bytes(3, "little")
        expected = -math.log(
            probability(ngram, adjusted_counts(counts - Counter([ngram])), discounts)
        )
        assert cost / ngram_model.COST_UNITS == pytest.approx(expected, abs=1e-6)


def test_applies_per_language_perplexity_bounds_regardless_of_resident_ngram_limit(
    spark,
):
    rng = random.Random(1)
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(100)
    )
    outlier_texts = [
        noise,
        generate_text(0, 100, "de"),
        " ".join(rng.choices(SYLLABLES["en"], k=100)),
    ]
    clean_rows = make_documents((generate_text(n, 200) for n in range(40)), 100)
    clean_rows += make_documents(
        (generate_text(n, 200, "de") for n in range(40)), 200, lang="de"
    )
    rows = [
        *make_documents(
            [*outlier_texts, generate_text(1, 49), generate_text(2, 30) * 3]
        ),
        *clean_rows,
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)

    result = judge_quality(docs)
    assert row_counts(result, "doc_id", *MEASURES) == Counter(
        (row["doc_id"], *reference_metrics(text_of(row))) for row in rows
    )
    results_by_id = {row.doc_id: row for row in result.collect()}
    assert [results_by_id[n].base_failed for n in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert all(
        results_by_id[n].log_perplexity > results_by_id[n].ceiling for n in (0, 1)
    )
    assert results_by_id[2].log_perplexity < results_by_id[2].floor
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept is False} - {
        None
    } == {*range(5), 9002, 9003, 9004}
    assert row_counts(
        judge_quality(docs, QualitySettings(resident_ngrams=500))
    ) == row_counts(result)


def test_keeps_clean_text_duplicated_across_half_the_corpus(spark):
    rows = make_documents(
        [*(generate_text(n, 200) for n in range(40)), *[generate_text(40, 200)] * 40]
    )
    assert row_counts(drop_low_quality(documents(spark, rows))) == row_counts(
        documents(spark, rows)
    )


def test_filter_decisions_agree_with_labels(spark, data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data / "labels.parquet").to_pylist()
    }
    predictions = rows_of(
        queries.perplexity_filter(spark, str(data)).where("NOT base_failed"),
        "doc_id",
        "kept",
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in predictions
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.perplexity_filter(spark, write_documents(tmp_path, [])).collect() == []
    )

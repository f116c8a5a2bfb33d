"""Tests for repeat removal and maximal repeat detection against brute force."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from tellerwatch.llm import queries
from tellerwatch.llm.interval_tree import prefix_intervals
from tellerwatch.llm.repeats import RepeatSettings, find_maximal_repeats, remove_repeats
from tests.llm.corpora import (
    row_counts,
    digest,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    perturb_text,
    text_of,
    write_documents,
)
from tests.support import rows_of


def brute_force_repeats(rows, min_length):
    """Yield each row's ID, size, removed span count, remaining bytes, maximal repeat start count and largest group size."""
    texts = [text_of(row).encode() for row in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    repeat_offsets = [
        [i for i in range(len(text)) if counts[text[i : i + min_length]] > 1]
        for text in texts
    ]
    left_contexts = defaultdict(set)
    for doc_index, (text, offsets) in enumerate(
        zip(texts, repeat_offsets, strict=True)
    ):
        for i in offsets:
            left_contexts[text[i : i + min_length]].add(
                text[i - 1] if i else f"start of {doc_index}"
            )
    for row, text, offsets in zip(rows, texts, repeat_offsets, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in offsets:
            removed_mask[i : i + min_length] = True
        num_starts = sum(
            len(left_contexts[text[i : i + min_length]]) > 1 for i in offsets
        )
        max_group_size = max(
            (counts[text[i : i + min_length]] for i in offsets), default=0
        )
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield row["doc_id"], len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes(), num_starts, max_group_size


def two_letter_texts(count, length_limit):
    rng = random.Random(3)
    return [
        "".join(rng.choices("ab", weights=[3, 1], k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def test_prefix_intervals_are_yielded_in_post_order():
    sorted_suffixes = [b"a", b"ana", b"anana", b"banana", b"na", b"nana"]
    assert list(prefix_intervals(sorted_suffixes)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
        (0, 0, 6),
    ]


def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, given_rows):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    texts = [
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{other_passage[:399]}{delimiter}" for delimiter in "XY"),
        generate_text(3, 200)[:250],
        generate_text(3, 200)[250:500],
        generate_text(3, 200)[:500],
        "z" * 400,
        "y" * 401,
        "é😀" * 20_000,
        "x" * 300_000,
        f"{generate_text(4, 100)} 1 {generate_text(5, 14_000)} 2 {generate_text(4, 100)}",
        generate_text(5, 14_000)[64_500:66_000],
    ]
    rows = [*make_documents(texts), *edge_case_rows(), *given_rows[:100]]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            num_spans,
            digest(remaining),
            *group_stats,
        )
        for doc_id, size, num_spans, remaining, *group_stats in brute_force_repeats(
            rows, 400
        )
    )
    assert [row[2] for row in list(expected)[:9]] == [400, 400, 0, 0, 0, 0, 0, 0, 401]
    assert (
        row_counts(
            queries.repeat_removal(spark, write_documents(tmp_path, rows)).drop(
                "shared_words"
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_results(spark, as_if_large):
    original = generate_text(6, 40)
    texts = [
        *[original] * 60,
        *(perturb_text(original, seed, 3) for seed in range(60)),
        *two_letter_texts(60, 200),
    ]
    rows = make_documents(texts)
    result = remove_repeats(
        documents(spark, rows), RepeatSettings(min_length=26, bucket_sites=3)
    )
    actual = [
        (doc_id, size, len(spans), *rest)
        for doc_id, size, spans, *rest in rows_of(result.drop("key"))
    ]
    assert actual == list(brute_force_repeats(rows, 26))


def brute_force_groups(texts):
    """Return the length and occurrences of each maximal repeat of at least 12 bytes."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 12, len(text) + 1):
                occurrences_by_substring[text[start:end]].append((doc_id, start))

    def is_diverse(occurrences, offset):
        adjacent_chars = [
            texts[doc_id][start + offset : start + offset + 1]
            for doc_id, start in occurrences
        ]
        return "" in adjacent_chars or len(set(adjacent_chars)) > 1

    return sorted(
        (len(repeat), occurrences)
        for repeat, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(repeat))
    )


def collect_repeat_groups(result):
    groups = [
        (group_key, [row[4:] for row in rows])
        for group_key, rows in groupby(rows_of(result), lambda row: row[:4])
    ]
    assert all(
        is_complete and count == len(occurrences)
        for (_, _, count, is_complete), occurrences in groups
    )
    return sorted((length, occurrences) for (_, length, _, _), occurrences in groups)


def test_maximal_repeats_and_occurrences_match_brute_force(spark):
    texts = two_letter_texts(12, 60)
    texts.append(max(texts, key=len))
    result = find_maximal_repeats(
        documents(spark, make_documents(texts)),
        RepeatSettings(min_length=12),
        lookahead=60,
    )
    assert collect_repeat_groups(result) == brute_force_groups(texts)


def test_long_repeat_extends_past_end_of_shorter_repeat(spark):
    passage = generate_text(7, 1_000)[:3_000]
    rows = make_documents(
        [f"A{passage}A", f"B{passage}B", f"C{passage[:1_000]}C", None, ""]
    )
    assert collect_repeat_groups(
        find_maximal_repeats(documents(spark, [*rows, rows[2]]))
    ) == [
        (1_000, [(0, 1), (1, 1), (2, 1), (2, 1)]),
        (1_002, [(2, 0), (2, 0)]),
        (3_000, [(0, 1), (1, 1)]),
    ]


def test_groups_are_complete_across_split_buckets_and_truncated_texts(spark):
    original = generate_text(6, 40)[:80]
    texts = [
        *(original[:end] for end in range(12, 81)),
        *(perturb_text(original, seed) for seed in range(20)),
    ]
    texts += [*two_letter_texts(20, 70) * 2, "x" * 70, "xyz" * 25]
    result = find_maximal_repeats(
        documents(spark, make_documents(texts)),
        RepeatSettings(min_length=12, bucket_sites=3),
    )
    assert collect_repeat_groups(result) == brute_force_groups(texts)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.repeat_removal(spark, write_documents(tmp_path, [])).collect() == []
    assert find_maximal_repeats(documents(spark, [])).collect() == []

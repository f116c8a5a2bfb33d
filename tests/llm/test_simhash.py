"""Tests for SimHash grouping against brute force, and for the recall guarantee of the Golay keys."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tellerwatch.llm import golay, queries
from tellerwatch.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fuzzy_keys,
    link_fingerprints,
)
from tests.llm.corpora import (
    row_counts,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    perturb_text,
    text_of,
    write_documents,
)
from tests.support import rows_of


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_words_two_bits_apart_share_a_codeword():
    words = np.arange(2048) ^ 0x5A5800
    keys = golay.nearby_codewords(words)
    assert Counter(len(set(row)) for row in keys.tolist()) == {1: 277, 6: 1771}
    for first_bit, second_bit in combinations(range(24), 2):
        neighbour_keys = golay.nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit) % 2**23
        )
        assert (keys[:, :, None] == neighbour_keys[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    bit_positions = (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    rng = np.random.default_rng(distance)
    for mask_batch in np.array_split(error_masks, 64):
        fingerprints = rng.integers(2**64, size=len(mask_batch), dtype=np.uint64)
        keys = fuzzy_keys(fingerprints, distance)
        neighbour_keys = fuzzy_keys(fingerprints ^ mask_batch, distance)
        assert (keys[:, :, None] == neighbour_keys[:, None, :]).any(axis=(1, 2)).all()


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="1 to 4 bits"):
        SimHashSettings(max_distance=5)


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("bucket_size", [1, 100])
def test_links_pairs_up_to_and_including_max_distance(spark, distance, bucket_size):
    rng, fingerprints = random.Random(2), set()
    for num_flips in [*range(1, 7)] * 4:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre - 2**63,
            (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips)))
            - 2**63,
        }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(
        fingerprints_df, SimHashSettings(max_distance=distance, bucket_size=bucket_size)
    )
    assert set(map(frozenset, rows_of(edges))) == set(
        map(frozenset, all_near_pairs(fingerprints, distance))
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 10_000), (2, 3), (1, 3)])
def test_connected_components_match_brute_force(spark, distance, bucket_size):
    rng = random.Random(1)

    def sample_neighbour(centre):
        return (
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        ) - 2**63

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        sample_neighbour(centre) for centre in centres * 4 + centres[:1] * 300
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(
        link_fingerprints(
            fingerprints_df,
            SimHashSettings(max_distance=distance, bucket_size=bucket_size),
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_near_pairs(fingerprints, distance)
    )


def test_report_matches_brute_force(spark, tmp_path, given_rows):
    texts = [
        "one",
        "One\tTWO",
        "one two",
        "É a",
        "é a",
        "a b c d",
        *(perturb_text(generate_text(1, 400), n) for n in range(30)),
    ]
    rows = [*make_documents(texts, 5000), *edge_case_rows(), *given_rows[:150]]
    fingerprints = [reference_fingerprint(text_of(row)) for row in rows]
    components = reference_components(fingerprints, all_near_pairs(fingerprints, 2))
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(fingerprint):
        ids = [
            row["doc_id"]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result = queries.near_duplicate_groups(spark, write_documents(tmp_path, rows))
    expected = [
        (row["doc_id"], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints, strict=True)
    ]
    assert row_counts(result, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )
    assert result.where("kept").count() == len(set(components.values()))


def test_keeps_one_document_per_group_with_skew_and_duplicate_rows(spark, as_if_large):
    skewed_rows = make_documents([generate_text(1, 100)] * 60)
    other_rows = make_documents([generate_text(2, 100)], 100)
    assert row_counts(
        drop_near_duplicates(documents(spark, skewed_rows + other_rows * 3))
    ) == row_counts(documents(spark, skewed_rows[:1] + other_rows))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.near_duplicate_groups(spark, write_documents(tmp_path, [])).collect()
        == []
    )

"""Tests for shared passage detection against a brute-force count of word n-grams."""

from collections import Counter, defaultdict

from tellerwatch.llm.passages import find_shared_passages
from tests.llm.corpora import (
    row_counts,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    text_of,
)


def brute_force_passages(rows, window_size):
    distinct_docs = {(row["doc_id"], text_of(row)) for row in rows}
    docs_by_hash = defaultdict(set)
    hashes_by_doc = {}
    for doc in distinct_docs:
        words = doc[1].encode().split()
        hashes_by_doc[doc] = [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for window_hash in hashes_by_doc[doc]:
            docs_by_hash[window_hash].add(doc)
    for (doc_id, _), hashes in hashes_by_doc.items():
        if shared := {
            i + offset
            for i, window_hash in enumerate(hashes)
            if len(docs_by_hash[window_hash]) > 1
            for offset in range(window_size)
        }:
            yield doc_id, len(shared)


def test_finds_only_cross_document_passages_over_fifty_words(spark, given_rows):
    long_enough = generate_text(1, 51)
    too_short = generate_text(2, 50)
    texts = [
        f"A {long_enough} B {too_short} C",
        "D E\t" + long_enough.replace(" ", " \n") + f" F {too_short} G",
        f"{generate_text(3, 80)} twice in one text {generate_text(3, 80)}",
        *["x " * 100_000] * 2,
    ]
    assert len(long_enough) < 400
    rows = [*make_documents(texts, -10), *edge_case_rows(), *given_rows]
    result = find_shared_passages(documents(spark, rows)).select(
        "key.doc_id", "shared_words", "passages"
    )
    assert row_counts(result, "doc_id", "shared_words") == Counter(
        brute_force_passages(rows, 51)
    )
    injected_matches = sorted(result.where("doc_id BETWEEN -10 AND -8").collect())
    assert injected_matches == [(-10, 51, [(1, 52)]), (-9, 51, [(2, 53)])]

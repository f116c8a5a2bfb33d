"""Test exact deduplication against reference SQL and hand-computed examples."""

import duckdb

from tellerwatch.llm import queries
from tellerwatch.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tellerwatch.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import (
    row_counts,
    document,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows, rows_of


def test_report_matches_reference_sql(spark, tmp_path, given_rows):
    data_dir = write_documents(tmp_path, [*given_rows, *edge_case_rows()])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(queries.exact_duplicate_groups(spark, data_dir), expected)


def test_groups_only_texts_equal_after_normalization(spark):
    prefix = generate_text(1, 100)
    texts = [
        f"{prefix} a",
        f"{prefix.upper()} A",
        f"{prefix} b",
        f"x{prefix[1:]} a",
        "ÉA",
        "Éa",
        "éa",
        "K",
        "K",
        None,
        "",
    ]
    result = rows_of(find_exact_duplicates(documents(spark, make_documents(texts))))
    assert [keep_id for _, keep_id, _, _ in result] == [
        1,
        1,
        2,
        3,
        5,
        5,
        6,
        7,
        8,
        10,
        10,
    ]
    assert [doc_id for doc_id, _, _, is_kept in result if not is_kept] == [0, 4, 9]


def test_deduplicates_skewed_groups_and_identical_rows(spark, as_if_large):
    expected = [
        document(99, "Hot"),
        document(7, "twice"),
        document(None, "alone"),
        document(-1, "named"),
    ]
    duplicates = [
        *make_documents(["hot"] * 60, 10),
        *[document(7, "twice")] * 40,
        document(None, "NAMED"),
    ]
    assert row_counts(
        drop_exact_duplicates(documents(spark, duplicates + expected))
    ) == row_counts(documents(spark, expected))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.exact_duplicate_groups(spark, write_documents(tmp_path, [])).collect()
        == []
    )

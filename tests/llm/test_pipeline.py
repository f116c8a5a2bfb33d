"""End-to-end tests that all five pipeline stages take effect and clean documents are tokenised."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tellerwatch.llm.mixing import mix_sources
from tests.llm.corpora import (
    row_counts,
    digest,
    document,
    documents,
    make_documents,
    edge_case_rows,
    generate_text,
    text_of,
    write_documents,
)
from tests.support import rows_of


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = make_documents((generate_text(n, 300) for n in range(60)), 100)
    clean += make_documents(
        (generate_text(n, 300) for n in range(60, 70)), 200, source="books"
    )
    low_quality = make_documents(
        [
            generate_text(70, 20),
            "buy now " * 100,
            generate_text(71, 300).replace(" ", "#$% |"),
        ]
    )
    duplicates = [
        document(50, clean[0]["text"].capitalize()),
        document(300, clean[1]["text"].replace(" ", "\n", 1)),
    ]
    docs = documents(spark, [*clean, *low_quality, *duplicates, *edge_case_rows()])

    columns = docs.columns
    id_counts = [row_counts(docs, "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        mixed, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(row_counts(docs, "doc_id"))

    def count_dropped_ids(stage_index):
        return Counter(
            doc_id
            for (doc_id,) in (
                id_counts[stage_index] - id_counts[stage_index + 1]
            ).elements()
        )

    assert count_dropped_ids(0) == Counter([0, 1, 2, None, 9002, 9003, 9004])
    assert count_dropped_ids(1) == Counter([50, None, 9006, 9006])
    assert count_dropped_ids(2) == Counter([300])
    assert row_counts(mixed, "source")["books",] > 10
    assert row_counts(docs, "doc_id", "decoded_sha256") == Counter(
        (doc_id, digest(text)) for doc_id, text in rows_of(mixed, "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("name", "wordless"), [("exact_dedup", [9003, 9004]), ("near_dedup", [9002])]
)
def test_deduplicates_unfiltered_edge_case_rows(spark, name, wordless):
    docs = documents(spark, edge_case_rows())
    deduplicated = row_counts(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert deduplicated <= row_counts(docs)
    non_blank_ids = [None, 9001, 9005, 9006, 9006, -9007, 2**62]
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(
        non_blank_ids + wordless
    )


def test_mixing_single_source_drops_only_blank_documents(spark):
    rows = [{**row, "source": None} for row in edge_case_rows()]
    non_blank_rows = [row for row in rows if text_of(row).split()]
    assert row_counts(
        corpus_pipeline.mix(spark, documents(spark, rows), "")
    ) == row_counts(documents(spark, non_blank_rows))


def test_encoding_round_trips_every_edge_case_row(spark):
    encoded = row_counts(
        corpus_pipeline.encode(spark, documents(spark, edge_case_rows()), ""),
        "doc_id",
        "decoded_sha256",
    )
    assert encoded == Counter(
        (row["doc_id"], digest(text_of(row))) for row in edge_case_rows()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = write_documents(tmp_path, make_documents("abcd"))
    output_dir = tmp_path / "out"
    calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.where(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 0"))
    failing_condition = "doc_id < 3 OR isnull(raise_error('stopped'))"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, str(output_dir))
    assert [entry.name for entry in output_dir.iterdir() if entry.is_dir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id < 3"))],
    )
    corpus_pipeline.main(["--data", input_dir, "--out", str(output_dir)])
    assert calls == ["doc_id > 0", failing_condition, "doc_id < 3"]
    assert capsys.readouterr().out.split() == [
        "first",
        "3",
        "rows",
        "second",
        "2",
        "rows",
    ]

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="another folder"):
        corpus_pipeline.run_with_checkpoints(
            spark, write_documents(tmp_path / "other", []), str(output_dir)
        )


def test_ordered_output_follows_mix_order_with_null_or_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    sources = ["web"] * 40 + ["books"] * 12 + [None] * 8
    rows = [
        document([None, 7, n][n % 3], generate_text(n, 60), source=source)
        for n, source in enumerate(sources)
    ]
    passthrough_stage = ("near_dedup", lambda spark, docs, data_dir: docs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [passthrough_stage, *corpus_pipeline.STAGES[3:]]
    )
    results = corpus_pipeline.run_with_checkpoints(
        spark, write_documents(tmp_path, rows), f"{tmp_path}/out", ordered=True
    )

    mixed = mix_sources(results["near_dedup"]).select(
        "position", "document.source", "document.text", "epoch"
    )
    expected = sorted(
        (position, source or "", digest(text), epoch)
        for position, source, text, epoch in mixed.collect()
    )
    files = sorted((tmp_path / "out" / "ordered").glob("*.parquet"))
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [
        (row["position"], row["source"] or "", row["decoded_sha256"], row["epoch"])
        for row in written
    ] == expected
    assert {row["epoch"] for row in written} == {0, 1}
    assert rows_of(results["ordered"], *results["bpe"].columns) == rows_of(
        results["bpe"]
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert (result.columns[:2], result.collect()) == (["doc_id", "n_tokens"], [])

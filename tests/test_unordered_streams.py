"""Tests that order-independent streams converge to the batch result across micro-batches and a restart."""

import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerwatch.plans import accounts_sql, dead_letters_sql, load_tests_sql, logs_sql
from tellerwatch.session import session_settings
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.streaming.accounts import AccountReplica
from tellerwatch.streaming.operations import (
    DeadLetterTriage,
    LatencyMonitor,
    LogCollector,
)
from tests.builders import START, log_line
from tests.support import (
    add_file,
    assert_same_rows,
    uncommit_last_batch,
    rows_of,
    run_sql,
    shuffle_and_split,
    values_of,
)


@pytest.fixture
def data(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def feed_shuffled(spark, data, tmp_path):
    """Return a helper that streams a third of a table's shuffled rows, then restarts to process the rest."""

    def run_stream(table_name, start_query):
        first_chunk, *remaining_chunks = shuffle_and_split(
            pq.read_table(data / f"{table_name}.parquet"), 3
        )
        for chunks in ([first_chunk], remaining_chunks):
            for chunk in chunks:
                add_file(tmp_path, table_name, chunk)
            start_query(
                stream_table(spark, str(tmp_path), table_name, max_files=1),
                f"{tmp_path}/checkpoint",
            ).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            LogCollector, "container_logs", logs_sql.LOG_INGEST_STREAM, id="logs"
        ),
        pytest.param(
            DeadLetterTriage,
            "topic_records",
            dead_letters_sql.DLQ_TRIAGE_STREAM,
            id="triage",
        ),
        pytest.param(
            LatencyMonitor,
            "load_probes",
            load_tests_sql.LOAD_LATENCY_STREAM,
            id="latency",
        ),
    ],
)
def test_stream_output_matches_reference_sql(
    spark, data, tmp_path, feed_shuffled, job, table, sql
):
    streaming_job = job(spark, f"{tmp_path}/output")
    feed_shuffled(table, streaming_job.start)
    expected = run_sql(sql, data)
    assert_same_rows(streaming_job.read().select(expected.column_names), expected)


def test_account_replica_matches_reference_sql(spark, data, tmp_path, feed_shuffled):
    replica = AccountReplica(spark, f"{tmp_path}/output")
    feed_shuffled(
        "account_changes",
        partial(replica.start, read_table(spark, str(data), "bank_accounts")),
    )
    assert_same_rows(replica.read(), run_sql(accounts_sql.ACCOUNT_MERGE_STREAM, data))


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    collector = LogCollector(spark, f"{tmp_path}/output")
    logs_df = stream_table(spark, str(tmp_path), "container_logs")
    query = collector.start(logs_df, f"{tmp_path}/checkpoint", every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            add_file(tmp_path, "container_logs", [log_line("up")])
            # Wait twice: the first call may return after a trigger that started before the file was added.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collector.read().count() == expected_count
    finally:
        query.stop()


def test_crash_recovery_does_not_duplicate_log_lines(spark, tmp_path):
    output_dir = tmp_path / "output"
    checkpoint_dir = tmp_path / "checkpoint"

    def ingest_logs(*lines):
        add_file(tmp_path, "container_logs", map(log_line, lines))
        logs_df = stream_table(spark, str(tmp_path), "container_logs")
        LogCollector(spark, str(output_dir)).start(
            logs_df, str(checkpoint_dir)
        ).awaitTermination()
        return values_of(spark.read.parquet(str(output_dir)), "log_line")

    assert ingest_logs("a", "a") == ["a", "a"]
    uncommit_last_batch(checkpoint_dir)
    assert ingest_logs("b") == ["a", "a", "b"]
    # Simulate a crash before the file sink recorded its output files in the metadata log.
    uncommit_last_batch(checkpoint_dir)
    for filename in ("1", ".1.crc"):
        (output_dir / "_spark_metadata" / filename).unlink(missing_ok=True)
    assert ingest_logs("c") == ["a", "a", "b", "c"]
    assert len(list(output_dir.glob("day=*/*.parquet"))) == 4


def test_expired_log_partitions_are_not_read(spark, tmp_path):
    collector = LogCollector(spark, f"{tmp_path}/output")
    add_file(
        tmp_path,
        "container_logs",
        [log_line("old", -86_400), log_line("just too old", -1), log_line("kept")],
    )
    collector.start(
        stream_table(spark, str(tmp_path), "container_logs"), f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert collector.expired_folders() == []
    reports = [
        rows_of(collector.expire(START + timedelta(days=7)), "kept", "expired")
        for _ in range(2)
    ]
    assert reports == [[(0, 1), (1, 1)], [(1, 0)]]
    (expired_folder,) = collector.expired_folders()
    for file in Path(expired_folder).iterdir():
        file.unlink()
    assert values_of(collector.read(), "log_line") == ["kept"]


def test_sink_retention_hides_old_files_without_deleting_them(spark, tmp_path):
    output_dir = tmp_path / "output"

    def ingest_log(line, retention):
        add_file(tmp_path, "container_logs", [log_line(line)])
        logs_df = stream_table(spark, str(tmp_path), "container_logs")
        LogCollector(spark, str(output_dir), retention).start(
            logs_df, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return values_of(spark.read.parquet(str(output_dir)), "log_line")

    with session_settings(
        spark, {"spark.sql.streaming.fileSink.log.compactInterval": 1}
    ):
        assert ingest_log("a", None) == ["a"]
        assert ingest_log("b", timedelta(days=8)) == ["a", "b"]
        time.sleep(6)
        assert ingest_log("c", timedelta(seconds=5)) == ["c"]
    assert len(list(output_dir.glob("day=*/*.parquet"))) == 3
    with pytest.raises(ValueError, match="at least a second"):
        LogCollector(spark, str(output_dir), timedelta(0))

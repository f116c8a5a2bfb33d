"""Tests for tables, topics, retention and scratch folders."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from tellerwatch.jobs.housekeeping import expire_records
from tellerwatch.jobs.transactions import publish_transactions
from tellerwatch.names import TRANSACTION_TOPIC
from tellerwatch.operators.retention import STANDARD_POLICY
from tellerwatch.plans import topics as topic_queries
from tellerwatch.plans.topics_sql import PUBLISHED_TRANSACTION_CONTENT
from tellerwatch.session import session_settings
from tellerwatch.sources import exports, rewrites, schemas, scratch
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.tables import BASE_LABEL, Outbox, Table
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.runner import start_foreach_batch
from tests.builders import START, at, record, transaction
from tests.support import (
    assert_same_rows,
    failing_writes,
    make_dataframe,
    rows_of,
    run_sql,
    values_of,
)


def messages(spark, start, count, key_col):
    return spark.range(start, start + count).select(
        "id", key_col.alias("record_key"), F.lit(b"x").alias("payload")
    )


def delete_retired_folders(table):
    for folder in rewrites.list_retired_folders(table):
        shutil.rmtree(folder)


def snapshot_table_files(table):
    """Map each of the table's visible Parquet files to its inode number."""
    return {
        file: file.stat().st_ino
        for file in Path(table.folder.path).glob("batch=*/**/*.parquet")
    }


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", base=spark.range(1))
    with failing_writes(str(tmp_path)), pytest.raises(OSError, match="unavailable"):
        table.append(spark.range(1, 3), "batch-1")
    before_retry_df = table.read()
    table.append(spark.range(1, 3), "batch-1")
    table.append(spark.range(7, 9), "batch-1")
    assert (values_of(before_retry_df, "id"), values_of(table.read(), "id")) == (
        [0],
        [0, 1, 2],
    )


def test_snapshot_replaces_rows_for_all_readers_without_deleting_files(spark, tmp_path):
    rewrites.save_snapshot(spark.range(1, 2), str(tmp_path))
    assert values_of(
        rewrites.save_snapshot(spark.range(2, 3), str(tmp_path)), "id"
    ) == [2]
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3, 4))
    assert (
        values_of(table.read(), "id")
        == values_of(ds.dataset(tmp_path).to_table(), "id")
        == [2, 3]
    )
    (retired_folder,) = rewrites.list_retired_folders(table)
    assert values_of(spark.read.parquet(retired_folder), "id") == [1]


def test_interrupted_compaction_blocks_reads_and_completes_on_rerun(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", "id bigint")
    for i in range(3):
        table.append(spark.range(i, i + 1))
    with failing_writes("/table/batch="), pytest.raises(OSError, match="unavailable"):
        rewrites.compact(table)
    with pytest.raises(RuntimeError, match="being rewritten"):
        table.read()
    rewrites.compact(table)
    assert (values_of(table.read(), "id"), len(table.labels())) == ([0, 1, 2], 1)


def test_concurrent_write_conflict_aborts_append(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (TopicStore(spark, str(tmp_path)) for _ in range(2))

    def commit_conflicting_write(*_):
        monkeypatch.undo()
        fast_writer.append("events", messages(spark, 0, 1, F.lit("fast")), ["id"])

    monkeypatch.setattr(HadoopPath, "write_text", commit_conflicting_write)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.append("events", messages(spark, 5, 1, F.lit("slow")), ["id"])
    assert values_of(slow_writer.read("events"), "record_key") == ["fast"]


def test_topic_partition_count_can_increase_but_not_decrease(spark, tmp_path):
    def append_messages(partition_count):
        topics = TopicStore(
            spark, str(tmp_path), partitions={"events": partition_count}
        )
        topics.append(
            "events", messages(spark, 0, 30, F.col("id").cast("string")), ["id"]
        )
        return rows_of(topics.read("events"), "partition_no", "offset_no")

    append_messages(2)
    assert len(set(append_messages(4))) == 60
    with pytest.raises(ValueError, match="cannot shrink"):
        append_messages(3)


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), "id bigint").append(spark.range(1), "../elsewhere")


def test_compaction_preserves_pending_outbox_batches(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path), "id bigint")
    labels = [outbox.append(spark.range(i, i + 1)) for i in range(4)]
    for label in labels[:2]:
        outbox.mark_forwarded(label)
    rewrites.compact(outbox)
    delete_retired_folders(outbox)
    assert (outbox.pending(), len(outbox.labels())) == (labels[2:], 3)
    assert (
        values_of(outbox.read_batches(*labels[2:]), "id"),
        outbox.read().count(),
    ) == ([2, 3], 4)


def test_append_assigns_contiguous_ordered_offsets_per_partition(
    spark, tmp_path, any_group_limit
):
    topics = TopicStore(
        spark,
        str(tmp_path),
        archive=make_dataframe(spark, schemas.RECORD, [record(41, b"", "a/b")]),
    )
    key_col = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 3 == 0, F.col("id").cast("string")
    )
    for start in (0, 40):
        batch_df = messages(spark, start, 40, key_col).withColumn(
            "record_ts", F.timestamp_seconds("id")
        )
        assert topics.append("a/b", batch_df, ["id"]) == 40
    written_rows = rows_of(
        topics.read_all().where(F.length("payload") > 0),
        "partition_no",
        "offset_no",
        "record_ts",
    )
    assert len(written_rows) == 80
    for partition, start_offset in enumerate([42, 0, 0]):
        offsets, timestamps = zip(
            *(row[1:] for row in written_rows if row[0] == partition), strict=True
        )
        assert offsets == tuple(range(start_offset, start_offset + len(offsets)))
        assert list(timestamps) == sorted(timestamps)


def test_published_transactions_preserve_content_key_and_order(spark, data_root):
    data_dir = data_root / "sf0.01"
    published_df = topic_queries.transaction_publish(spark, str(data_dir))
    assert_same_rows(
        published_df.drop("partition_no", "offset_no"),
        run_sql(PUBLISHED_TRANSACTION_CONTENT, data_dir),
    )
    rows = rows_of(
        published_df,
        "partition_no",
        "offset_no",
        "source_partition",
        "source_offset",
        "record_key",
    )
    keys = {row[4] for row in rows}
    assert len({(row[0], row[4]) for row in rows}) == len(keys)
    for partition in range(6):
        partition_rows = [row for row in rows if row[0] == partition]
        assert [row[1] for row in partition_rows] == list(range(len(partition_rows)))
        assert [row[2:4] for row in partition_rows] == sorted(
            row[2:4] for row in partition_rows
        )
        assert len({row[4] for row in partition_rows}) > len(keys) / 10


def test_publishing_reports_incomplete_transactions_as_failed(spark, tmp_path):
    topics = TopicStore(spark, str(tmp_path))
    transactions_df = make_dataframe(
        spark,
        schemas.TRANSACTION_RECORD,
        [transaction(0), transaction(1, currency=None)],
    )
    report = publish_transactions(transactions_df, topics, "load-1")
    assert (report.sent, report.failed, values_of(report.unsent, "offset_no")) == (
        1,
        1,
        [1],
    )
    assert publish_transactions(transactions_df, topics, "load-1").sent == 0


def test_small_batch_writes_one_file_per_day_partition(spark, tmp_path):
    topics = TopicStore(spark, str(tmp_path))
    hourly_ts = F.timestamp_seconds(F.col("id") * 3600)
    batch_df = messages(spark, 0, 72, F.col("id").cast("string")).withColumn(
        "record_ts", hourly_ts
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        topics.append(TRANSACTION_TOPIC, batch_df, ["id"])
    assert sorted(file.parent.name for file in tmp_path.rglob("*.parquet")) == [
        f"day=1970-01-0{n}" for n in (1, 2, 3)
    ]
    assert topics.read(TRANSACTION_TOPIC).count() == 72


def test_retention_uses_strict_cutoff_is_idempotent_and_preserves_end_offsets(
    spark, tmp_path
):
    topics = TopicStore(spark, str(tmp_path), partitions={TRANSACTION_TOPIC: 1})
    boundary_records = [
        record(0, b"kept", record_ts=START),
        record(1, b"old", record_ts=at(-0.001)),
    ]
    topics.append(
        TRANSACTION_TOPIC,
        make_dataframe(spark, schemas.RECORD, boundary_records),
        ["offset_no"],
    )
    table = topics.table(TRANSACTION_TOPIC)
    week_later = START + timedelta(days=7)
    reports = [
        rows_of(expire_records(table, STANDARD_POLICY, week_later), "kept", "expired")
        for _ in range(2)
    ]
    assert reports == [[(1, 1)], [(1, 0)]]
    assert len(rewrites.list_retired_folders(table)) == 1
    topics.append(TRANSACTION_TOPIC, messages(spark, 0, 1, F.lit("key")), ["id"])
    assert rows_of(table.read(), "offset_no", "payload") == [(0, b"kept"), (2, b"x")]


def test_retention_rewrites_one_partition_and_streams_read_retained_records_once(
    spark, tmp_path
):
    topics = TopicStore(spark, f"{tmp_path}/topics", partitions={TRANSACTION_TOPIC: 1})
    table = topics.table(TRANSACTION_TOPIC)

    def publish(start, count):
        eight_hourly_ts = F.timestamp_seconds(
            F.col("id") * 8 * 3600 + int(START.timestamp())
        )
        batch_df = messages(spark, start, count, F.lit("key")).withColumn(
            "record_ts", eight_hourly_ts
        )
        topics.append(TRANSACTION_TOPIC, batch_df, ["id"])

    def consume(consumer_name):
        offsets = []
        checkpoint_dir = f"{tmp_path}/{consumer_name}"
        stream_df = topics.read_stream(TRANSACTION_TOPIC)
        query = start_foreach_batch(
            stream_df,
            lambda df, _: offsets.extend(values_of(df, "offset_no")),
            checkpoint_dir,
        )
        query.awaitTermination()
        return offsets

    publish(0, 10)
    assert consume("running") == list(range(10))
    inodes_before = snapshot_table_files(table)
    expire_records(table, STANDARD_POLICY, START + timedelta(days=7, hours=32))
    (rewritten_file,) = (
        file
        for file, inode in snapshot_table_files(table).items()
        if inodes_before[file] != inode
    )
    assert values_of(spark.read.parquet(str(rewritten_file)), "offset_no") == [4, 5]
    (retired_folder,) = rewrites.list_retired_folders(table)
    assert sorted(day.name for day in Path(retired_folder).glob("batch=*/*")) == [
        "day=2025-03-09",
        "day=2025-03-10",
    ]
    assert values_of(spark.read.parquet(table.folder.path), "offset_no") == list(
        range(4, 10)
    )
    assert consume("new") == values_of(table.read(), "offset_no") == list(range(4, 10))
    delete_retired_folders(table)
    assert (
        consume("after clean-up")
        == values_of(table.read(), "offset_no")
        == list(range(4, 10))
    )
    publish(10, 1)
    assert consume("running") == consume("new") == [10]
    expire_records(table, STANDARD_POLICY, START + timedelta(days=30))
    assert (table.read().count(), len(table.labels()), table.end_offsets()) == (
        0,
        1,
        [11],
    )


def test_topic_without_retention_policy_retains_all_records(spark, tmp_path):
    topics = TopicStore(spark, str(tmp_path))
    topics.append("events", messages(spark, 0, 2, F.lit("key")), ["id"], now=START)
    report_df = expire_records(
        topics.table("events"), STANDARD_POLICY, START + timedelta(days=999)
    )
    assert (rows_of(report_df, "kept", "expired"), topics.read("events").count()) == (
        [(2, 0)],
        2,
    )


def test_day_filter_prunes_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "ts timestamp", day_of="ts")
    table.append(
        spark.range(240, numPartitions=1).select(
            F.timestamp_seconds(F.col("id") * 3600).alias("ts")
        )
    )
    filtered_df = table.read(F.col("day") == date(1970, 1, 3))
    assert len(filtered_df.collect()) == 24
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "day" in scan.metadata().apply("PartitionFilters")
    assert (
        scan.metrics().apply("numFiles").value(),
        len(snapshot_table_files(table)),
    ) == (1, 10)


def test_offsets_continue_after_archive_fully_expires(spark, tmp_path):
    archive_df = make_dataframe(spark, schemas.RECORD, [record(41, b"old")])
    topics = TopicStore(
        spark, str(tmp_path), archive_df, partitions={TRANSACTION_TOPIC: 1}
    )
    expire_records(
        topics.table(TRANSACTION_TOPIC), STANDARD_POLICY, START + timedelta(days=8)
    )
    topics.append(TRANSACTION_TOPIC, messages(spark, 0, 1, F.lit("key")), ["id"])
    assert values_of(topics.read_all(), "offset_no") == [42]


def test_database_export_serializes_maps_as_json_with_sorted_keys(spark):
    df = make_dataframe(
        spark,
        "details map<string,string>",
        [{"details": [("é", None), ("a", '"')]}, {"details": []}, {}],
    )
    assert values_of(exports.to_database_rows(df), "details") == [
        None,
        '{"a":"\\"","é":null}',
        "{}",
    ]


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        folder = scratch.scratch_folder(spark, "test")
        assert folder.exists()
        assert folder.path.startswith(scratch.get_shared_folder(spark))
    assert not folder.exists()


def test_shared_folder_defaults_to_local_filesystem_in_local_mode():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch.get_shared_folder(
        SimpleNamespace(sparkContext=spark_context, conf={})
    ).startswith("file:")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_all_scans_archive_once(spark, tmp_path, capsys):
    archive_df = make_dataframe(
        spark, schemas.RECORD, [record(4, b"x", topic) for topic in "abcd"]
    )
    topics = TopicStore(
        spark, str(tmp_path), scratch.materialize(archive_df), dict.fromkeys("abce", 1)
    )
    for topic in "abe":
        topics.append(topic, messages(spark, 0, 1, F.lit("key")), ["id"])
    topics.table("c").append(topics.read("c"), BASE_LABEL)
    records_df = topics.read_all()
    assert rows_of(records_df, "topic", "offset_no") == list(
        zip("aabbcde", [4, 5, 4, 5, 4, 4, 0], strict=True)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        topics.read_all().explain()
    assert capsys.readouterr().out.count("tellerwatch-stage") == 1

"""Migrate a topic to a new version with a different partition count."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.headers import header_text, text_headers
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators import consumption
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TopicStore

# Headers appended to each migrated record: its source partition and offset, and whether it was unread by the group.
_SOURCE_PARTITION = "migrated.partition"
_SOURCE_OFFSET = "migrated.offset"
_WAS_UNREAD = "migrated.unread"
_LABEL = "migration"


def migrate_topic(
    topics: TopicStore,
    commits: Table,
    source: str,
    target: str,
    partition_count: int,
    group: str,
    now: datetime | None = None,
) -> DataFrame:
    """Copy `source` to the empty topic `target` and commit offsets so `group` neither skips nor reprocesses records.

    A target partition mixes records from several source partitions, each consumed up to a different offset. Consumed
    records are therefore written before unread ones, both in source order, and the offset is committed at the boundary.

    Stop the source's producers and the consumer group first. Records are published atomically before the offsets are
    committed, and both steps are idempotent. The source and its commits are unchanged. Returns `migrated_records`.
    """
    if source == target or partition_count < 1:
        raise ValueError(
            "a topic is migrated to another one with at least one partition"
        )
    topics = topics.with_partitions(target, partition_count)
    if not topics.table(target).has(_LABEL):
        if not topics.read(target).isEmpty():
            raise ValueError(f"{target} holds records already")
        topics.append(
            target,
            _build_migration_records(topics.read(source), commits.read(), group),
            ["was_unread", *POSITION_COLUMNS],
            _LABEL,
        )
    if (
        commits.read()
        .where((F.col("consumer_group") == group) & (F.col("topic") == target))
        .isEmpty()
    ):
        commit_metadata = {
            "consumer_group": F.lit(group),
            "topic": F.lit(target),
            "committed_at": timestamp_literal(now),
        }
        commits.append(
            _compute_next_offsets(topics.read(target), partition_count).withColumns(
                commit_metadata
            )
        )
    return migrated_records(topics, commits, target, group)


def migrated_records(
    topics: TopicStore, commits: Table, topic: str, group: str
) -> DataFrame:
    """Return the migrated records with their source positions, the group's `committed_offset` and a `pending` flag."""
    return consumption.join_group_offsets(
        topics.read(topic), commits.read(), group
    ).select(
        header_text(_SOURCE_PARTITION).try_cast("int").alias("source_partition"),
        header_text(_SOURCE_OFFSET).try_cast("long").alias("source_offset"),
        *POSITION_COLUMNS,
        F.col("next_offset").alias("committed_offset"),
        consumption.is_unread().alias("pending"),
        "record_key",
        "record_ts",
        "payload",
        "headers",
    )


def _build_migration_records(
    records: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    flagged = consumption.join_group_offsets(records, commits, group).withColumn(
        "was_unread", consumption.is_unread()
    )
    header_columns = {
        _SOURCE_PARTITION: "partition_no",
        _SOURCE_OFFSET: "offset_no",
        _WAS_UNREAD: "was_unread",
    }
    migration_headers = text_headers(
        {header: F.col(column) for header, column in header_columns.items()}
    )
    return flagged.withColumn(
        "headers", F.coalesce(F.concat("headers", migration_headers), migration_headers)
    )


def _compute_next_offsets(records: DataFrame, partition_count: int) -> DataFrame:
    """Compute each target partition's `next_offset` as its count of already consumed records."""
    consumed = records.where(header_text(_WAS_UNREAD) == "false").select(
        *POSITION_COLUMNS
    )
    partitions = records.sparkSession.range(partition_count, numPartitions=1).toDF(
        "partition_no"
    )
    combined = consumed.unionByName(partitions, allowMissingColumns=True)
    return combined.groupBy("partition_no").agg(
        F.count("offset_no").alias("next_offset")
    )

"""Tests for migrating a topic to a new version. Payloads are synthetic."""

from collections import defaultdict

import pytest

from tellerwatch.jobs.migration import migrate_topic
from tellerwatch.names import DETECTOR, TRANSACTION_TOPIC
from tellerwatch.plans import topics, topics_sql
from tellerwatch.plans.topics import NEXT_TOPIC
from tests.builders import START, headers
from tests.support import assert_same_rows, rows_of, run_sql


def migrate(store, partition_count=4):
    return migrate_topic(
        store.topics,
        store.commits,
        TRANSACTION_TOPIC,
        NEXT_TOPIC,
        partition_count,
        DETECTOR,
        START,
    )


def test_committed_offset_separates_consumed_and_pending_records_in_each_target_partition(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    migrated = topics.topic_version_migration(spark, str(data_dir))
    position_cols = ["partition_no", "offset_no", "committed_offset"]
    assert_same_rows(
        migrated.drop(*position_cols),
        run_sql(topics_sql.MIGRATED_RECORD_CONTENT, data_dir),
    )
    rows_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    sort_cols = ["pending", "source_partition", "source_offset"]
    for partition, *row, key in rows_of(
        migrated, *position_cols, *sort_cols, "record_key"
    ):
        rows_by_partition[partition].append(row)
        partitions_by_key[key].add(partition)
    assert sorted(rows_by_partition) == list(range(12))
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )
    for rows in rows_by_partition.values():
        assert [row[0] for row in rows] == list(range(len(rows)))
        assert {row[1] for row in rows} == {sum(not row[2] for row in rows)}
        assert [row[2:] for row in rows] == sorted(row[2:] for row in rows)

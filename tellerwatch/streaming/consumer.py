"""Run an ordered stream from its consumer group's committed offsets instead of from new files."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import any_of
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators import consumption
from tellerwatch.sources.tables import new_label
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.ordered import UNREAD, OrderedStream


def drain_backlog(
    stream: OrderedStream, topics: TopicStore, max_batches: int | None = None
) -> int:
    """Consume the stream's topic from the offsets in its `commits`, and return the number of micro-batches run.

    Any backlog left by an earlier call is processed first. If the stream lacks its history, records before the
    committed offsets are also replayed in order; they rebuild its state and have no other effect.
    """
    batch_count = stream.work_off(max_batches)
    if batch_count == max_batches:
        return batch_count
    offsets, min_commit_ts = _get_committed_offsets(stream)
    records = topics.read(stream.topic).withColumns(
        {UNREAD: _build_offset_filter(offsets), "committed_at": min_commit_ts}
    )
    backlog = records if stream.lacks_history() else records.where(UNREAD)
    if backlog.isEmpty():
        return batch_count
    stream.queue(backlog, new_label())
    return batch_count + stream.work_off(
        None if max_batches is None else max_batches - batch_count
    )


def clamp_inherited_offsets(stream: OrderedStream, topics: TopicStore) -> None:
    """Reset inherited offsets that exceed their partition's end offset to that end offset.

    Otherwise the consumer group would skip the next records published.
    """
    offsets, min_commit_ts = _get_committed_offsets(stream)
    if not offsets:
        return
    end_offsets = dict(
        topics.read(stream.topic)
        .groupBy("partition_no")
        .agg(F.max("offset_no") + 1)
        .collect()
    )
    end_offsets.update(enumerate(topics.table(stream.topic).end_offsets()))
    if clamped := {
        partition: end_offsets.get(partition, 0)
        for partition, offset in offsets.items()
        if offset > end_offsets.get(partition, 0)
    }:
        offsets_table = pa.table(
            {"partition_no": list(clamped), "next_offset": list(clamped.values())}
        )
        commit_columns = {
            "consumer_group": F.lit(stream.group),
            "topic": F.lit(stream.topic),
            "committed_at": F.greatest(timestamp_literal(stream.now), min_commit_ts),
        }
        stream.commits.append(
            stream.spark.createDataFrame(offsets_table)
            .coalesce(1)
            .withColumns(commit_columns)
        )


def _get_committed_offsets(stream: OrderedStream) -> tuple[dict[int, int], Column]:
    """Return the group's offset per partition and the earliest commit timestamp that would supersede them all."""
    commits = stream.commits.read().where(
        (F.col("consumer_group") == stream.group) & (F.col("topic") == stream.topic)
    )
    rows = (
        consumption.positions(commits)
        .select("partition_no", "next_offset", F.unix_micros("committed_at"))
        .collect()
    )
    last_commit_us = max((commit_us for _, _, commit_us in rows), default=0)
    return {partition: offset for partition, offset, _ in rows}, F.timestamp_micros(
        F.lit(last_commit_us + 1)
    )


def _build_offset_filter(offsets: Mapping[int, int]) -> Column:
    """Build a filter for unread records. Literal offsets let predicate pushdown skip consumed records."""
    partition_col = F.col("partition_no")
    offset_col = F.col("offset_no")
    is_unread = any_of(
        (partition_col == partition) & (offset_col >= offset)
        for partition, offset in offsets.items()
    )
    return is_unread | ~partition_col.isin(list(offsets))

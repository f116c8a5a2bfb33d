"""Consumer group offsets, lag and unread records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.operators.picks import last_per_key
from tellerwatch.sources.scratch import broadcast_if_small, materialize

GROUP_PARTITION_KEYS = ["consumer_group", "topic", "partition_no"]


def positions(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition. After a rewind, this is not the highest offset."""
    return last_per_key(commits, GROUP_PARTITION_KEYS, ["committed_at", "next_offset"])


def get_subscriptions(commits: DataFrame) -> DataFrame:
    """Return distinct (group, topic) pairs, treating any past commit as a subscription."""
    return commits.select("consumer_group", "topic").distinct()


def join_subscriber_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per record and subscribed group, with the group's committed offset for that partition."""
    subscribed = records.join(broadcast_if_small(get_subscriptions(commits)), "topic")
    return subscribed.join(
        broadcast_if_small(positions(commits)), GROUP_PARTITION_KEYS, "left"
    )


def join_group_offsets(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Join each record to the committed offset of `group` for its partition, even if the group is not subscribed."""
    group_offsets = broadcast_if_small(
        positions(commits.where(F.col("consumer_group") == group))
    )
    return records.withColumn("consumer_group", F.lit(group)).join(
        group_offsets, GROUP_PARTITION_KEYS, "left"
    )


def is_unread() -> Column:
    """Return whether a record is at or after the committed offset. Without a commit, all records are unread."""
    return F.col("next_offset").isNull() | (F.col("offset_no") >= F.col("next_offset"))


def build_offset_commits(
    processed_records: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build commits that advance each group to its highest processed offset plus one.

    The timestamp is never earlier than the previous commit's; otherwise clock skew could cause the new
    commit to be ignored.
    """
    return processed_records.groupBy(*GROUP_PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("next_offset"),
        F.greatest(F.max("committed_at"), timestamp_literal(now)).alias("committed_at"),
    )


def lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition, in offsets and in records."""
    return (
        join_subscriber_offsets(records, commits)
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            (F.max("offset_no") + 1).alias("end_offset"),
            F.max("next_offset").alias("committed_offset"),
            (F.max("offset_no") + 1 - F.max("next_offset")).alias("offset_lag"),
            F.count_if(is_unread()).alias("unread_records"),
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset, causing reprocessing. Timestamp ties use the highest offset."""
    history = commits.groupBy(*GROUP_PARTITION_KEYS, "committed_at").agg(
        F.max("next_offset").alias("to_offset")
    )
    with_previous = ordered_groups(
        materialize(history), GROUP_PARTITION_KEYS, ["committed_at"]
    ).previous("before", "to_offset")
    offsets_rewound = F.col("before.to_offset") - F.col("to_offset")
    return with_previous.where(offsets_rewound > 0).select(
        *GROUP_PARTITION_KEYS,
        "committed_at",
        F.col("before.to_offset").alias("from_offset"),
        "to_offset",
        offsets_rewound.alias("offsets_rewound"),
    )

"""Topic retention policies and their impact on storage and consumers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch import names
from tellerwatch.functions.expressions import any_of, first_match
from tellerwatch.functions.text import byte_length
from tellerwatch.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    plus_seconds,
    utc_day,
)
from tellerwatch.operators import consumption


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods in days, matched by exact topic name, then by suffix. Unmatched topics never expire."""

    by_name: Mapping[str, int] = field(default_factory=dict)
    by_suffix: Mapping[str, int] = field(default_factory=dict)

    def days(self) -> Column:
        """Return the retention period for each row's `topic`; null if unlimited."""
        return first_match(self._cases())

    def shortest_days(self, topic: str | None = None) -> int | None:
        """Return the retention period for `topic`, or the shortest overall if omitted; None if unlimited."""
        if topic is None:
            return min([*self.by_name.values(), *self.by_suffix.values()], default=None)
        suffix_matches = (
            days for suffix, days in self.by_suffix.items() if topic.endswith(suffix)
        )
        return self.by_name.get(topic, next(suffix_matches, None))

    def has_expired(self, as_of: Column) -> Column:
        """Return a pushdown-friendly predicate for records strictly older than their topic's retention period."""
        cutoffs = [
            (condition, plus_seconds(as_of, -days * SECONDS_PER_DAY))
            for condition, days in self._cases()
        ]
        return any_of(
            condition & (F.col("record_ts") < cutoff) for condition, cutoff in cutoffs
        )

    def _cases(self) -> list[tuple[Column, int]]:
        """Return mutually exclusive conditions on `topic`, each paired with its retention in days."""
        topic = F.col("topic")
        cases = [(topic == name, days) for name, days in self.by_name.items()]
        already_matched = topic.isin(list(self.by_name))
        for suffix, days in self.by_suffix.items():
            cases.append((topic.endswith(suffix) & ~already_matched, days))
            already_matched |= topic.endswith(suffix)
        return cases


# The platform's retention periods, in days.
STANDARD_POLICY = RetentionPolicy(
    by_name={
        names.TRANSACTION_TOPIC: 7,
        names.ALERT_TOPIC: 30,
        names.NOTIFICATION_TOPIC: 3,
    },
    by_suffix={names.RETRY_SUFFIX: 1, names.DEAD_LETTER_SUFFIX: 14},
)


def expiry_report(
    records_df: DataFrame, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """Report retained and expired record counts, freed bytes and the oldest retained offset per topic partition."""
    is_expired = F.col("is_expired")
    return (
        records_df.withColumn("is_expired", policy.has_expired(timestamp_literal(now)))
        .groupBy("topic", "partition_no")
        .agg(
            F.count_if(~is_expired).alias("kept"),
            F.count_if(is_expired).alias("expired"),
            F.sum(byte_length(F.when(is_expired, F.col("payload")))).alias(
                "freed_bytes"
            ),
            F.min(F.when(~is_expired, F.col("offset_no"))).alias("oldest_offset"),
        )
    )


def find_records_at_risk(
    records_df: DataFrame, commits_df: DataFrame, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """Count unread records that have expired or will expire within a day, per consumer group and topic."""
    unread_df = consumption.join_subscriber_offsets(records_df, commits_df).where(
        consumption.is_unread()
    )
    is_expired = policy.has_expired(timestamp_literal(now))
    is_expired_tomorrow = policy.has_expired(
        plus_seconds(timestamp_literal(now), SECONDS_PER_DAY)
    )
    return (
        unread_df.select("consumer_group", "topic", "record_ts")
        .unionByName(
            commits_df.select("consumer_group", "topic"), allowMissingColumns=True
        )
        .groupBy("consumer_group", "topic")
        .agg(
            F.count("record_ts").alias("unread"),
            F.count_if(is_expired).alias("lost_now"),
            F.count_if(is_expired_tomorrow & ~is_expired).alias("lost_next_day"),
            F.min("record_ts").alias("oldest_unread_ts"),
        )
    )


def daily_growth(records_df: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Return the key and payload bytes written per topic and UTC day, and the total bytes retained on that day."""
    size = byte_length(F.col("payload")) + byte_length(F.col("record_key"))
    daily_df = records_df.groupBy(
        "topic", utc_day(F.col("record_ts")).alias("record_day")
    ).agg(
        F.count("*").alias("records"),
        F.sum(size).alias("written_bytes"),
        F.max(size).alias("largest_bytes"),
    )
    window = Window.partitionBy("topic").orderBy(F.unix_date("record_day"))
    total_bytes = F.sum("written_bytes")
    periods = sorted({*policy.by_name.values(), *policy.by_suffix.values()})
    rolling_sums = [
        (policy.days() == days, total_bytes.over(window.rangeBetween(1 - days, 0)))
        for days in periods
    ]
    return daily_df.withColumn(
        "retained_bytes", first_match(rolling_sums, otherwise=total_bytes.over(window))
    )

"""Reports on catch-up and recovery runs, built from their stored output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.headers import origin_position
from tellerwatch.jobs.store import Store
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    DETECTOR,
    NOTIFIER,
    POSITION_COLUMNS,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators import consumption, dead_letters
from tellerwatch.operators.consumption import GROUP_PARTITION_KEYS
from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.operators.replay import REPLAYED
from tellerwatch.operators.skew import salted_join
from tellerwatch.sources import payloads
from tellerwatch.sources.scratch import prepare_lookup, materialize


def backlog_report(store: Store, records: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the detector's and notifier's backlog and processing results per partition of the archived `records`.

    Start offsets are taken from `commits`.
    """
    stages = [
        (
            DETECTOR,
            TRANSACTION_TOPIC,
            store.written(ALERT_TOPIC).select(*origin_position()),
        ),
        (NOTIFIER, ALERT_TOPIC, store.alerts.ingested.read().select(*POSITION_COLUMNS)),
    ]
    stage_reports = []
    for group, topic, emitted in stages:
        archived = consumption.join_group_offsets(
            records.where(F.col("topic") == topic), commits, group
        )
        initial_backlog = materialize(
            archived.groupBy(*GROUP_PARTITION_KEYS).agg(
                F.max("next_offset").alias("start_offset"),
                F.count_if(consumption.is_unread()).alias("backlog"),
                F.max("offset_no").alias("last_archived"),
            )
        )
        dlq_records = store.written(topic + DEAD_LETTER_SUFFIX).select(
            *dead_letters.source_position(), F.lit(True)
        )
        outputs = dlq_records.union(emitted.select("*", F.lit(False))).toDF(
            *POSITION_COLUMNS, "is_letter"
        )
        counts = (
            outputs.join(
                prepare_lookup(initial_backlog.select("partition_no", "last_archived")),
                "partition_no",
            )
            .where(F.col("offset_no") <= F.col("last_archived"))
            .groupBy("partition_no")
            .agg(
                F.count_if("is_letter").alias("dead_letters"),
                F.count_if(~F.col("is_letter")).alias("emitted"),
            )
        )
        stage_reports.append(
            initial_backlog.join(counts, "partition_no", "left").fillna(
                0, ["dead_letters", "emitted"]
            )
        )
    metric_columns = [
        "start_offset",
        "backlog",
        "dead_letters",
        "emitted",
        "committed_offset",
        "offset_lag",
    ]
    return (
        reduce(DataFrame.union, stage_reports)
        .join(store.lag(), GROUP_PARTITION_KEYS, "left")
        .select(*GROUP_PARTITION_KEYS, *metric_columns)
    )


def incident_report(store: Store) -> DataFrame:
    """Report the outcome of each dead-lettered transaction, with alert and notification counts if it was replayed.

    Archived dead letters have origin OLD and report their own position. Those written by the store's detector have
    origin NEW and report the source record's position.
    """
    dlq_topic = TRANSACTION_TOPIC + DEAD_LETTER_SUFFIX
    dlq_records = store.replay().journal.read().where(F.col("topic") == dlq_topic)
    replayed = payloads.decode_trusted(
        dlq_records.where(F.col("outcome") == REPLAYED), payloads.TRANSACTION[:1]
    )
    republished = _number_duplicates(
        store.written(TRANSACTION_TOPIC).where(F.col("headers").isNull())
    )
    alert_counts = (
        store.written(ALERT_TOPIC)
        .groupBy(*origin_position())
        .count()
        .toDF(*POSITION_COLUMNS, "alerts")
    )
    alerts_per_copy = republished.join(
        alert_counts, list(POSITION_COLUMNS), "left"
    ).select("content", "copy", "alerts")
    replayed_with_alerts = _number_duplicates(replayed, "txn_id").join(
        alerts_per_copy, ["content", "copy"], "left"
    )

    notification_counts = (
        store.alerts.ingested.read()
        .groupBy("txn_id")
        .agg(F.count("*").alias("notifications"))
    )
    replay_alert_counts = materialize(
        replayed_with_alerts.select(*POSITION_COLUMNS, "txn_id", "alerts")
    )
    replay_counts = salted_join(
        replay_alert_counts, notification_counts, ["txn_id"], POSITION_COLUMNS, "left"
    )
    source_positions = store.written(dlq_topic).select(
        *POSITION_COLUMNS, F.struct(*dead_letters.source_position()).alias("source")
    )
    return (
        dlq_records.join(
            replay_counts.fillna(0, ["alerts", "notifications"]),
            list(POSITION_COLUMNS),
            "left",
        )
        .join(source_positions, list(POSITION_COLUMNS), "left")
        .select(
            F.when(F.col("source").isNull(), "OLD").otherwise("NEW").alias("origin"),
            *(
                F.coalesce(F.col("source")[name], name).alias(name)
                for name in POSITION_COLUMNS
            ),
            "record_key",
            "outcome",
            "txn_id",
            "alerts",
            "notifications",
        )
    )


def _number_duplicates(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Number records that have the same key and payload, in position order.

    Replayed records have no headers, but replay preserves order, so the nth duplicate matches the nth dead letter.
    Each payload is hashed once, and only its digest, position and `extra_columns` are shuffled.
    """
    hashed = materialize(
        records.select(
            *POSITION_COLUMNS,
            *extra_columns,
            dead_letters.content_digest().alias("content"),
        )
    )
    return ordered_groups(hashed, ["content"], POSITION_COLUMNS).running_sum(
        copy=F.lit(1)
    )

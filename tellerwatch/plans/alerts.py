"""Queries for alert ingestion, customer notification and exactly-once delivery checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.jobs import notification
from tellerwatch.jobs.notification import AlertStore
from tellerwatch.names import ALERT_TOPIC, NOTIFICATION_TOPIC, POSITION_COLUMNS
from tellerwatch.operators import alert_reports, change_feed, constraints
from tellerwatch.operators.ingestion import first_deliveries
from tellerwatch.plans.context import (
    AS_OF,
    get_batch_size,
    read_topics,
    create_work_dir,
)
from tellerwatch.sources import payloads
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.notifier import FirstDeliveries, Notifier


def notifier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw alert records through the notifier and return the stored alerts with their notifications."""
    work_dir = create_work_dir(spark)
    store = _store(spark, data_dir, work_dir)
    topics = TopicStore(spark, f"{work_dir}/topics")
    load_accounts = partial(_accounts, spark, data_dir)
    batch_size = get_batch_size(read_topics(spark, data_dir, ALERT_TOPIC))
    notifier = Notifier(
        store,
        topics,
        load_accounts,
        f"{work_dir}/checkpoint",
        batch_records=batch_size,
        now=AS_OF,
    )
    notifier.run(stream_table(spark, data_dir, "topic_records"))
    return store.ingested.read().select(
        "alert_id",
        "notification_id",
        *POSITION_COLUMNS,
        "txn_id",
        "account_id",
        "rule_name",
        "severity",
        "customer_id",
        "channel",
        "status",
    )


def alert_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a backlog of decoded alerts and return the outcome of each delivery."""
    store = _store(spark, data_dir, create_work_dir(spark))
    return notification.ingest_backlog(
        _read_deliveries(spark, data_dir), _accounts(spark, data_dir), store, AS_OF
    )


def notification_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new alerts, publish one event per notification, and return the published events."""
    work_dir = create_work_dir(spark)
    store = _store(spark, data_dir, work_dir)
    topics = TopicStore(spark, f"{work_dir}/topics")
    store.ingest(
        _read_deliveries(spark, data_dir), _accounts(spark, data_dir), now=AS_OF
    )
    store.publish(topics, AS_OF)
    return payloads.decode_trusted(
        topics.read(NOTIFICATION_TOPIC), payloads.NOTIFICATION
    ).select(
        "alert_id",
        "notification_id",
        "record_key",
        "partition_no",
        "customer_id",
        "channel",
        "created_at",
    )


def unknown_account_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine alerts for unknown accounts, then retry them after applying the account change feed."""
    store = _store(spark, data_dir, create_work_dir(spark))
    accounts = _accounts(spark, data_dir)
    store.ingest(_read_deliveries(spark, data_dir), accounts, now=AS_OF)
    return store.recover(
        change_feed.apply_changes(
            accounts, read_table(spark, data_dir, "account_changes")
        ),
        AS_OF,
    )


def dlq_alert_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reingest all dead-lettered alerts, deduplicating against the processed-events ledger."""
    work_dir = create_work_dir(spark)
    store = _store(spark, data_dir, work_dir)
    topics = TopicStore(spark, f"{work_dir}/topics")
    records = read_table(spark, data_dir, "topic_records")
    return notification.reingest_dead_letters(
        records, _accounts(spark, data_dir), store, topics, AS_OF
    )


def alert_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the relational alert table from the deliveries, with details as JSON."""
    path = f"{create_work_dir(spark)}/alerts"
    return notification.load_alert_table(
        _read_deliveries(spark, data_dir), _accounts(spark, data_dir), path, AS_OF
    )


def alert_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of deliveries, keeping the first per alert and counting duplicates."""
    work_dir = create_work_dir(spark)
    deduplicator = FirstDeliveries(spark, f"{work_dir}/first_deliveries")
    deduplicator.start(
        stream_table(spark, data_dir, "alert_deliveries"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return deduplicator.read()


def unprocessed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered alerts missing from each consumer group's processed-events ledger."""
    return alert_reports.find_unprocessed_alerts(
        _read_deliveries(spark, data_dir), _read_ledger(spark, data_dir)
    )


def unknown_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing accounts that block notifications, with the number of pending alerts for each."""
    return alert_reports.find_missing_accounts(
        _read_deliveries(spark, data_dir), _accounts(spark, data_dir)
    )


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest alerts per account for case investigation."""
    alert_columns = ["txn_id", "rule_name", "severity", "detected_at"]
    alerts = first_deliveries(
        _read_deliveries(spark, data_dir), "account_id", *alert_columns
    )
    return alert_reports.get_latest_alerts_per_account(alerts, 5).select(
        "account_id", "recency", "alert_id", *alert_columns
    )


def double_alerted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with multiple alert IDs for the same rule, which cause duplicate notifications."""
    return alert_reports.find_duplicate_alerts(_read_deliveries(spark, data_dir))


def alert_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detection-to-ingestion latency and pending alert counts by day and severity."""
    return alert_reports.summarize_ingest_delays(
        _read_deliveries(spark, data_dir), _read_ledger(spark, data_dir)
    )


def alert_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert table constraints that each delivery would violate in a bulk load."""
    deliveries = _read_deliveries(spark, data_dir).select(
        *POSITION_COLUMNS, "alert_id", "account_id", "rule_name", "severity"
    )
    validated = constraints.with_violations(
        deliveries, constraints.alert_constraints(_accounts(spark, data_dir))
    )
    return validated.select(
        *POSITION_COLUMNS,
        F.explode("violations.violation").alias("violation"),
        "alert_id",
    ).distinct()


def alert_account_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to its account holder and status as of detection time, flagging a different current holder."""
    alerts = first_deliveries(
        _read_deliveries(spark, data_dir), "account_id", "detected_at"
    )
    return change_feed.join_holders_as_of(
        alerts,
        read_table(spark, data_dir, "account_changes"),
        _accounts(spark, data_dir),
    )


def notification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published notifications per alert and in total to verify exactly-once delivery."""
    counts = alert_reports.notification_counts(
        _read_published_notifications(spark, data_dir)
    )
    return counts.select("alert_id", "notifications", "sms", "push", "email")


def notification_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with published events to find lost, duplicated and unexpected notifications."""
    return alert_reports.reconcile_notifications(
        _read_ledger(spark, data_dir), _read_published_notifications(spark, data_dir)
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_deliveries")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_events")


def _read_published_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_topics(spark, data_dir, NOTIFICATION_TOPIC)
    return payloads.well_formed(payloads.decode(records, payloads.NOTIFICATION))


def _store(spark: SparkSession, data_dir: str, work_dir: str) -> AlertStore:
    return AlertStore(
        spark, f"{work_dir}/alerts", earlier_markers=_read_ledger(spark, data_dir)
    )

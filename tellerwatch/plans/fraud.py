"""Transaction queries for fraud detection, rule backtesting and traffic analysis."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.json_text import to_sorted_json
from tellerwatch.jobs import detection
from tellerwatch.jobs.store import Store
from tellerwatch.jobs.store_reports import backlog_report
from tellerwatch.names import (
    ALERT_TOPIC,
    DETECTOR,
    NOTIFIER,
    POSITION_COLUMNS,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators import consumption, fraud_reports, fraud_rules, velocity
from tellerwatch.operators.fraud_rules import DEFAULT_SETTINGS
from tellerwatch.operators.skew import salted_join
from tellerwatch.plans.context import (
    AS_OF,
    get_batch_size,
    read_topics,
    create_work_dir,
)
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.sources.rewrites import save_snapshot
from tellerwatch.streaming.detector import (
    Detector,
    VelocityAlerts,
    read_published_alerts,
    read_state,
)
from tellerwatch.streaming.flow import Services, detect_and_notify

TRAINING_CUTOFF = datetime(2025, 2, 22, tzinfo=timezone.utc)
IDLE_KEY_EXPIRY = timedelta(hours=48)


def amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with severity and details for each transaction above the amount threshold."""
    return _with_details_json(
        fraud_rules.amount_alerts(read_table(spark, data_dir, "bank_txns"))
    )


def velocity_counts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per key over a trailing one-minute window in event-time order."""
    window_counts = velocity.count_by_event_time(
        _read_timestamped_records(spark, data_dir), DEFAULT_SETTINGS.window_seconds
    )
    return window_counts.withColumn("fires", DEFAULT_SETTINGS.velocity_fires())


def velocity_counts_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming velocity rule's count for each record, including late records and timestamp ties."""
    window_counts = velocity.count_by_arrival_order(
        _read_timestamped_records(spark, data_dir), DEFAULT_SETTINGS.window_seconds
    )
    return window_counts.withColumn("fires", DEFAULT_SETTINGS.velocity_fires())


def velocity_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save each key's velocity history for restoring, inspecting or sizing the detector's state."""
    state = velocity.build_final_state(
        read_table(spark, data_dir, "bank_txns"), DEFAULT_SETTINGS.window_seconds
    )
    return save_snapshot(state, f"{create_work_dir(spark)}/velocity_state")


def velocity_late_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that trigger the velocity rule in either streaming or an event-time backfill, but not both."""
    return fraud_reports.late_record_impact(read_table(spark, data_dir, "bank_txns"))


def velocity_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active and cumulative distinct keys to size velocity state when keys never expire."""
    return fraud_reports.estimate_key_growth(read_table(spark, data_dir, "bank_txns"))


def velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded transactions through the velocity rule and return the published alerts."""
    return _with_details_json(
        read_published_alerts(_run_velocity_rule(spark, data_dir).topics)
    )


def velocity_idle_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming velocity rule with a 48-hour idle-key timeout to bound state size.

    The `in_history` column indicates whether an alert's key is still in state once the stream has caught up.
    """
    store = _run_velocity_rule(spark, data_dir, IDLE_KEY_EXPIRY)
    alerts = _with_details_json(read_published_alerts(store.topics))
    retained_keys = read_state(spark, store.checkpoint(DETECTOR)).select(
        "record_key", F.lit(True).alias("in_history")
    )
    joined = salted_join(
        alerts, retained_keys, ["record_key"], POSITION_COLUMNS, "left"
    )
    return joined.fillna({"in_history": False}).select(*alerts.columns, "in_history")


def detector_restore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore velocity state from the archive, process the live topic, and return the final checkpointed state."""
    archive = read_table(spark, data_dir, "bank_txns")
    settings = DEFAULT_SETTINGS
    store = _run_fraud_detector(
        spark,
        data_dir,
        velocity.get_latest_timestamps(
            archive, settings.window_seconds, settings.limit
        ),
    )
    velocity_alerts = read_published_alerts(store.topics).where(
        F.col("rule_name") == fraud_rules.VELOCITY_RULE
    )
    alert_counts = velocity_alerts.groupBy("record_key").agg(
        F.count("*").alias("velocity_alerts")
    )
    state = read_state(spark, store.checkpoint(DETECTOR)).select(
        "record_key", "latest_ms"
    )
    return state.join(alert_counts, "record_key", "left").fillna({"velocity_alerts": 0})


def fraud_detector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw transaction records through both rules and return the published alerts."""
    return read_published_alerts(_run_fraud_detector(spark, data_dir).topics).select(
        *POSITION_COLUMNS,
        "rule_name",
        "alert_id",
        "record_key",
        "txn_id",
        "account_id",
        "severity",
        F.col("details.amount").cast("decimal(14,2)").alias("amount"),
        "details.channel",
    )


def fraud_detector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both rules over archived transactions and store one alert per rule and transaction."""
    transactions = read_table(spark, data_dir, "bank_txns")
    return detection.backfill_alerts(
        transactions, f"{create_work_dir(spark)}/alerts", now=AS_OF
    ).select(
        "rule_name",
        "txn_id",
        "alert_id",
        "account_id",
        "severity",
        "amount",
        "record_ts",
        *POSITION_COLUMNS,
        "firings",
    )


def transactions_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and notifier end to end and count notifications by rule, severity and channel."""
    records = stream_table(spark, data_dir, "topic_records")
    accounts = read_table(spark, data_dir, "bank_accounts")
    return detect_and_notify(records, accounts, create_work_dir(spark), now=AS_OF)


def backlog_drain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and notifier in bounded batches from their committed offsets until consumer lag is zero."""
    load_table = partial(read_table, spark, data_dir)
    records = load_table("topic_records")
    commits = load_table("offset_commits")
    store = Store(
        spark, create_work_dir(spark), records, commits, load_table("processed_events")
    )
    services = Services(store, partial(load_table, "bank_accounts"), now=AS_OF)
    replace(
        services, step_records=get_batch_size(store.topics.read(TRANSACTION_TOPIC))
    ).detect()
    unread_alerts = consumption.join_group_offsets(
        store.topics.read(ALERT_TOPIC), commits, NOTIFIER
    ).where(consumption.is_unread())
    replace(services, step_records=get_batch_size(unread_alerts)).notify()
    return backlog_report(store, records, commits)


def rule_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerted accounts across a grid of thresholds, limits and window sizes."""
    return fraud_reports.sweep_settings(
        read_table(spark, data_dir, "bank_txns"),
        thresholds=[2_500, 5_000, 10_000, 20_000],
        limits=[3, 5, 10],
        windows=[30, 60, 300],
    )


def rule_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed fraud labels for each rule and for both combined."""
    return fraud_reports.evaluate_rules(read_table(spark, data_dir, "bank_txns"))


def amount_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount thresholds for target alert rates of 10%, 1% and 0.1%, per channel and overall."""
    return fraud_reports.calibrate_threshold(
        read_table(spark, data_dir, "bank_txns"), [100, 10, 1]
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the topic and flag those with conflicting values."""
    return fraud_reports.repeated_transactions(read_table(spark, data_dir, "bank_txns"))


def hot_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that exceed 2% of daily traffic and would cause partition skew."""
    hot_keys = fraud_reports.find_hot_keys(read_table(spark, data_dir, "bank_txns"))
    return hot_keys.withColumnRenamed("key_records", "approx_records")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged accounts into cases, linking those that share a customer or paid a merchant on the same day."""
    return fraud_reports.group_linked_accounts(
        read_table(spark, data_dir, "bank_txns"),
        read_table(spark, data_dir, "bank_accounts"),
    )


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on labeled records before the cutoff and score all later records."""
    transactions = read_table(spark, data_dir, "bank_txns")
    return detection.train_and_score(
        transactions, TRAINING_CUTOFF, f"{create_work_dir(spark)}/model"
    )


def _run_velocity_rule(
    spark: SparkSession, data_dir: str, idle: timedelta | None = None
) -> Store:
    store = Store(spark, create_work_dir(spark))
    batch_size = get_batch_size(read_table(spark, data_dir, "bank_txns"))
    rule = VelocityAlerts(
        store.topics,
        store.checkpoint(DETECTOR),
        idle=idle,
        batch_records=batch_size,
        now=AS_OF,
    )
    rule.run(stream_table(spark, data_dir, "bank_txns"))
    return store


def _run_fraud_detector(
    spark: SparkSession, data_dir: str, initial_state: DataFrame | None = None
) -> Store:
    store = Store(spark, create_work_dir(spark))
    batch_size = get_batch_size(read_topics(spark, data_dir, TRANSACTION_TOPIC))
    detector = Detector(
        store.topics, store.checkpoint(DETECTOR), batch_records=batch_size, now=AS_OF
    )
    if initial_state is not None:
        detector.restore(initial_state)
    detector.run(stream_table(spark, data_dir, "topic_records"))
    return store


def _read_timestamped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns").select(
        *POSITION_COLUMNS, "record_key", "record_ts"
    )


def _with_details_json(alerts: DataFrame) -> DataFrame:
    details_json = to_sorted_json(F.col("details")).alias("details_json")
    return alerts.select(
        *POSITION_COLUMNS,
        "record_key",
        "txn_id",
        "account_id",
        "rule_name",
        "severity",
        details_json,
    )

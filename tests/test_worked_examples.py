"""Test reports on small synthetic inputs against hand-computed results: ties, offset rewinds, nulls and boundaries."""

import math
from datetime import date, timedelta

import pytest

from tellerwatch.names import ALERT_TOPIC, NOTIFICATION_TOPIC, TRANSACTION_TOPIC
from tellerwatch.plans import catalog
from tellerwatch.plans.context import AS_OF
from tests.builders import (
    START,
    account,
    at,
    commit,
    compact_json,
    delivery,
    headers,
    log_line,
    marker,
    probe,
    record,
    samples,
    transaction,
    uid,
)
from tests.support import add_file, rows_of

SECONDS_PER_DAY = 86_400
MARCH_9 = date(2025, 3, 9)
TRANSACTION_DLQ_TOPIC = TRANSACTION_TOPIC + ".dlq"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes input tables and returns a function to run a named query on them."""

    def write_tables(**tables):
        for name, rows in tables.items():
            add_file(tmp_path, name, rows)
        return lambda query_name, *columns: rows_of(
            catalog()[query_name](spark, str(tmp_path)), *columns
        )

    return write_tables


def test_backtests(given):
    # Account 1's fifth record is exactly 60 seconds after its first.
    burst = [
        transaction(n, 15 * n, confirmed_fraud=label)
        for n, label in enumerate([None, None, False, True, True])
    ]
    large = [
        transaction(5, 0, "10000.00", 2, confirmed_fraud=False),
        transaction(6, 0, "10000.01", 3, record_key=None),
    ]
    run = given(
        bank_txns=[
            *burst,
            *large,
            transaction(7, 0, "20000.00", 3, confirmed_fraud=False),
        ]
    )
    assert [row[1:] for row in run("rule_setting_sweep")] == [
        *[(2500, 0, 3, 2), (5000, 0, 3, 2), (10000, 0, 2, 1), (20000, 0, 0, 0)],
        *[
            (3, 30, 3, 1),
            (3, 60, 1, 1),
            (3, 300, 1, 1),
            (5, 30, 0, 0),
            (5, 60, 1, 1),
            (5, 300, 1, 1),
        ],
        *[(10, 30, 0, 0), (10, 60, 0, 0), (10, 300, 0, 0)],
    ]
    assert run("rule_label_evaluation") == [
        ("AMOUNT_THRESHOLD", 0, 1, 2, 2, 0.0, 0.0),
        ("EITHER", 1, 1, 1, 2, 0.5, 0.5),
        ("VELOCITY_WINDOW", 1, 0, 1, 3, 1.0, 0.5),
    ]


def test_live_alerts_on_late_record_and_backfill_on_latest_event(given):
    run = given(
        bank_txns=[
            transaction(n, second) for n, second in enumerate([10, 20, 30, 40, 0])
        ]
    )
    effects = run(
        "velocity_late_record_impact",
        "offset_no",
        "arrival_count",
        "time_count",
        "effect",
    )
    assert effects == [(3, 4, 5, "BACKFILL_ONLY"), (4, 5, 1, "LIVE_ONLY")]


def test_detects_duplicate_transactions_and_inconsistent_record_keys(given):
    retried = transaction(
        1,
        2.5,
        txn_id=uid(5009),
        partition_no=1,
        event_time=START,
        metadata=[("retry", "1")],
    )
    conflicting = transaction(
        4, holder=2, txn_id=uid(5003), merchant_id="M-1", record_key=None
    )
    other_txns = [
        transaction(3, holder=2),
        transaction(5, holder=3, record_key="OTHER"),
        transaction(6, holder=4),
    ]
    run = given(bank_txns=[transaction(9), retried, conflicting, *other_txns])
    assert run("repeated_transactions") == [
        (uid(5003), 2, 0, 3, 0, True),
        (uid(5009), 2, 0, 9, 2500, False),
    ]
    assert run("split_record_keys") == [
        (uid(1), 2, 0, 0, 2),
        (uid(2), 2, 1, 0, 1),
        (uid(3), 1, 0, 1, 1),
    ]


def test_hot_keys_are_detected_per_utc_day_excluding_null_keys(given):
    keys = ["hot"] * 5 + [None] * 50 + [f"key {n}" for n in range(195)]
    rows = [transaction(n, record_key=key) for n, key in enumerate(keys)]
    run = given(bank_txns=[*rows, transaction(999, 22 * 3600, record_key="key 0")])
    assert run("hot_record_keys") == [
        (MARCH_9, "hot", 200, 5),
        (date(2025, 3, 10), "key 0", 1, 1),
    ]


def test_publish_to_notifications_end_to_end(given):
    burst = [transaction(n, n, record_key=None) for n in range(5)]
    large = [
        transaction(5, 900, "20000.01"),
        transaction(6, 0, "15000", 2),
        transaction(7, 0, "15000", holder=9),
    ]
    run = given(
        bank_txns=[*burst, *large, {**large[1], "offset_no": 8}],
        bank_accounts=[account(1), account(2)],
    )
    assert run("publish_to_notifications") == [
        ("AMOUNT_THRESHOLD", "HIGH", "SMS", 1, 1),
        ("AMOUNT_THRESHOLD", "MEDIUM", "PUSH", 1, 1),
        ("VELOCITY_WINDOW", "MEDIUM", "PUSH", 1, 1),
    ]


def test_alert_delivery_reports(given):
    run = given(
        alert_deliveries=[
            *[delivery(5, 10, detected_at=at(2))] * 2,
            delivery(
                0, 10, holder=7, severity="HIGH", partition_no=1, detected_at=at(9)
            ),
            delivery(6, 11, txn_id=uid(5010)),
            delivery(7, 12, txn_id=uid(5010)),
            *[
                delivery(
                    8, 13, holder=7, severity="LOW", txn_id=uid(5010), rule_name="OTHER"
                )
            ]
            * 2,
            delivery(9, 13, holder=7, severity="LOW"),
        ],
        processed_events=[
            marker(10, second=1),
            marker(11, second=3),
            marker(12, "desk"),
            marker(99, "desk"),
        ],
        bank_accounts=[account(1, status="CLOSED")],
    )
    duplicate_alerts = run(
        "double_alerted_transactions", "alert_id", "original_alert_id", "gap_us"
    )
    assert duplicate_alerts == [(uid(10), uid(11), 2_000_000), (uid(12), uid(11), 0)]
    assert run("alert_ingest_delay") == [
        (MARCH_9, "LOW", 0, 1, None, None, None),
        (MARCH_9, "MEDIUM", 2, 1, -1_000_000, 3_000_000, 3_000_000),
    ]
    unprocessed = run("unprocessed_alerts", "consumer_group", "offset_no")
    assert unprocessed == [
        ("desk", 5),
        ("desk", 6),
        ("desk", 8),
        ("notifier", 7),
        ("notifier", 8),
    ]
    assert run("unknown_account_alerts") == [(uid(7), 3, 2, 1, START, at(9))]


def test_recent_alerts_are_limited_to_five_with_ties_broken_by_id(given):
    run = given(
        alert_deliveries=[delivery(n, 20 - n, detected_at=at(n // 2)) for n in range(7)]
    )
    assert run("recent_alerts", "recency", "alert_id") == list(
        enumerate(map(uid, [14, 15, 16, 17, 18]), start=1)
    )


def test_notification_reports(given):
    def make_notification(offset, alert_no, channel):
        ids = {
            "notification_id": uid(1),
            "customer_id": uid(2),
            "alert_id": uid(alert_no),
        }
        return record(
            offset,
            compact_json({**ids, "channel": channel, "created_at": 0}),
            NOTIFICATION_TOPIC,
        )

    events = [(10, "SMS"), (10, "PUSH"), (11, "EMAIL"), (12, "FAX"), (13, "SMS")]
    run = given(
        topic_records=[
            make_notification(offset, *event) for offset, event in enumerate(events)
        ],
        processed_events=[marker(10), marker(11), marker(12), marker(13, "desk")],
    )
    counts = [
        (uid(10), 2, 1, 1, 0),
        (uid(11), 1, 0, 0, 1),
        (uid(13), 1, 1, 0, 0),
        ("ALL", 4, 2, 1, 1),
    ]
    assert run("notification_counts") == counts
    mismatches = [
        (uid(10), "DUPLICATED", 2, START),
        (uid(12), "LOST", 0, START),
        (uid(13), "UNEXPECTED", 1, None),
    ]
    assert run("notification_reconcile") == mismatches


def test_topic_reports(given):
    def make_record(offset, key, payload, day, partition=0):
        envelope = {
            "record_key": key,
            "record_ts": at(day * SECONDS_PER_DAY),
            "partition_no": partition,
        }
        return record(offset, payload, NOTIFICATION_TOPIC, **envelope)

    records = [
        make_record(4, "é", b"123", 0),
        make_record(6, "z", b"", 2),
        make_record(9, None, b"1", 3),
        make_record(0, None, None, 3, 1),
    ]
    run = given(topic_records=records)
    assert run("topic_totals") == [(NOTIFICATION_TOPIC, 2, 11, 4)]
    assert [row[1:] for row in run("partition_key_skew")] == [
        (0, 3, 0.75, 1, 2, "z", 1),
        (1, 1, 0.25, 1, 0, None, 0),
    ]
    assert [row[2:] for row in run("topic_daily_growth")] == [
        (1, 5, 5, 5),
        (1, 1, 1, 6),
        (2, 1, 1, 2),
    ]


def test_consumer_offset_reports(given):
    cutoff = AS_OF - timedelta(days=7)
    one_ms = timedelta(milliseconds=1)
    timestamps = [
        cutoff - 2 * one_ms,
        cutoff - one_ms,
        cutoff,
        cutoff + timedelta(days=1),
    ]
    run = given(
        topic_records=[
            *(record(2 * n, b"", record_ts=ts) for n, ts in enumerate(timestamps)),
            record(5, b"", partition_no=1, record_ts=AS_OF),
        ],
        offset_commits=[
            commit(7),
            commit(1, second=5),
            *[commit(2, second=5)] * 2,
            commit(3, topic=ALERT_TOPIC),
        ],
    )
    assert [row[2:] for row in run("consumer_lag")] == [
        (0, 7, 2, 5, 3),
        (1, 6, None, None, 1),
    ]
    assert run("consumer_rewinds") == [("audit", TRANSACTION_TOPIC, 0, at(5), 7, 2, 5)]
    risks = [
        ("audit", ALERT_TOPIC, 0, 0, 0, None),
        ("audit", TRANSACTION_TOPIC, 4, 1, 1, cutoff - one_ms),
    ]
    assert run("retention_loss_risk") == risks


def test_load_test_reports(given):
    run = given(
        load_probes=[
            *[probe(1, "SENT", 0), probe(1, "CONSUMED", 0.1)] * 2,
            *[
                probe(2, "FAILED", 0.9),
                probe(2, "SENT", 2),
                probe(2, "CONSUMED", 2.2),
                probe(2, "CONSUMED", 5),
            ],
            *[probe(3, "SENT", 2), probe(4, "CONSUMED", 3)],
            *[probe(1, "SENT", 2.5, rate=200), probe(1, "CONSUMED", 2.4, rate=200)],
        ]
    )
    assert run("send_running_totals") == [
        (1, at(0), 1, 1, 1, 1),
        (1, at(2), 3, 0, 4, 1),
    ]
    assert run("load_delivery_reconcile") == [
        (1, 100, 3, 1, 1, 1, 1, False),
        (1, 200, 1, 1, 0, 0, 0, True),
    ]
    stages = [
        (1, 100, 3, 2, 1.5, 200_000, 200_000, False),
        (1, 200, 1, 1, None, -100_000, -100_000, True),
    ]
    assert run("staged_load_report") == stages


def test_consumer_group_reports(given):
    def make_lag_samples(values, topic, partition):
        return samples(
            "kafka_consumergroup_lag",
            values,
            consumergroup="g",
            topic=topic,
            partition=partition,
        )

    # The second five-minute window starts at step 20, and its first change is measured relative to step 2.
    members = samples(
        "kafka_consumergroup_members",
        [1, 2, 3, *[None] * 17, 2, 2, 5, 4],
        consumergroup="g",
    )
    run = given(
        metric_samples=[
            *members,
            *make_lag_samples([7], "a", "10"),
            *make_lag_samples([7], "a", "9"),
            *make_lag_samples([-1], "b", "0"),
        ]
    )
    assert run("rebalance_storms") == [("east", "g", at(300), 3, 2.0, 5.0, None)]
    max_lag_rows = [("a", 7.0, "10", 13.0, 1.0), ("b", -1.0, "0", 13.0, 1.0)]
    assert [row[3:] for row in run("consumer_group_overview")] == max_lag_rows
    assert run("cluster_overview") == [("east", START, "group_lag", "g", 13.0)]


def test_gauge_reports(given):
    def make_offset_samples(offset_type, values, topic="a.dlq", partition="0"):
        return samples(
            f"kafka_topic_partition_{offset_type}_offset",
            values,
            topic=topic,
            partition=partition,
        )

    dlq_offsets = [
        *make_offset_samples("current", [9, 9]),
        *make_offset_samples("oldest", [4, math.nan]),
        *make_offset_samples("current", [5], partition="1"),
    ]
    unnamed_dlq_offsets = [
        *make_offset_samples("current", [9], ".dlq"),
        *make_offset_samples("oldest", [0], ".dlq"),
    ]
    log_sizes = samples(
        "broker_log_size_bytes", [*[999] * 20, 10, None, 12], job="broker"
    )
    cert_expiry = samples(
        "cert_expiry_seconds", [100, 100, 100, 10**9, 100], subject="a"
    )
    run = given(
        metric_samples=[
            *dlq_offsets,
            *unnamed_dlq_offsets,
            *log_sizes,
            *cert_expiry,
            *samples("kafka_brokers", [2, 2, 3]),
        ]
    )
    assert run("dlq_backlog_depth") == [("east", "a.dlq", START, 5.0, 1)]
    assert [row[2:] for row in run("soak_drift_report")] == [
        ("job=broker", 2, 10.0, 12.0, pytest.approx(240))
    ]
    episodes = [
        ("CertExpiringSoon", 2, 0),
        ("DlqBacklog", 0, 1),
        ("KafkaBrokerCountBelowExpected", 0, 1),
    ]
    assert run("alert_rule_summary", "alert_name", "fired", "only_pending") == episodes


def test_counts_errors_from_five_minutes_before_episode_until_last_step_ends(given):
    labels = {"alertname": "Down", "alertstate": "firing", "severity": "critical"}
    boundary_logs = [
        log_line("Error", second, container="/b")
        for second in (-300.001, -300, 29.999, 30)
    ]
    other_logs = [
        *[log_line("FATAL", 1, container="a")] * 2,
        log_line("fine", 1),
        log_line("error", 1, site="west"),
    ]
    run = given(
        metric_samples=samples("ALERTS", [1, 1, *[None] * 40, 1], **labels),
        container_logs=[*boundary_logs, *other_logs],
    )
    assert [row[3:] for row in run("incident_error_context")] == [
        (START, at(15), 4, "a"),
        (at(630), at(630), 0, None),
    ]

"""Tests that each alert produces exactly one notification, regardless of how it is delivered."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tellerwatch.jobs import notification
from tellerwatch.jobs.housekeeping import expire_records
from tellerwatch.jobs.notification import AlertStore
from tellerwatch.names import ALERT_TOPIC, DEAD_LETTER_SUFFIX, NOTIFICATION_TOPIC
from tellerwatch.operators import constraints
from tellerwatch.operators.retention import STANDARD_POLICY
from tellerwatch.plans import alerts, alerts_sql
from tellerwatch.sources import payloads, rewrites, schemas
from tellerwatch.sources.inputs import stream_table
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.notifier import FirstDeliveries, Notifier
from tests.builders import START, account, alert_record, delivery, headers, record, uid
from tests.support import (
    add_file,
    assert_same_rows,
    failing_writes,
    uncommit_last_batch,
    make_dataframe,
    rows_of,
    run_sql,
    shuffle_and_split,
    values_of,
)

ALERT_DLQ_TOPIC = ALERT_TOPIC + DEAD_LETTER_SUFFIX


@pytest.fixture
def accounts(spark):
    return make_dataframe(
        spark, schemas.ACCOUNT, [account(1), account(2, status="CLOSED")]
    )


@pytest.fixture
def store(spark, tmp_path):
    common_fields = {
        "topic": ALERT_TOPIC,
        "partition_no": 0,
        "offset_no": 0,
        "processed_at": START,
    }
    markers = [
        {"event_id": uid(90), "consumer_group": "notifier", **common_fields},
        {"event_id": uid(91), "consumer_group": "case-desk", **common_fields},
    ]
    return AlertStore(
        spark, f"{tmp_path}/alerts", make_dataframe(spark, schemas.MARKER, markers)
    )


@pytest.fixture
def topics(spark, tmp_path):
    return TopicStore(spark, f"{tmp_path}/topics")


@pytest.fixture
def feed(spark, tmp_path, accounts, store, topics):
    def run_notifier(records, **options):
        if records:
            add_file(tmp_path, "topic_records", records)
        stream_df = stream_table(spark, str(tmp_path), "topic_records")
        Notifier(
            store, topics, lambda: accounts, f"{tmp_path}/checkpoint", **options
        ).run(stream_df)

    return run_notifier


def published(topics):
    return payloads.well_formed(
        payloads.decode(topics.read(NOTIFICATION_TOPIC), payloads.NOTIFICATION)
    )


def test_ingest_backlog_reports_every_delivery_and_is_idempotent(
    spark, accounts, store
):
    cases = [
        (delivery(0, 10, holder=7), ("UNKNOWN_ACCOUNT", None)),
        (delivery(1, 10, severity="HIGH"), ("INGESTED", "SMS")),
        (delivery(2, 10, holder=7), ("DUPLICATE", None)),
        (delivery(3, 90), ("DUPLICATE", None)),
        (delivery(4, 91), ("INGESTED", "PUSH")),
        (delivery(5, 11, holder=2, severity="LOW"), ("INGESTED", "EMAIL")),
        *[(delivery(offset, 11), ("DUPLICATE", None)) for offset in range(6, 15)],
    ]
    deliveries_df = make_dataframe(
        spark, schemas.ALERT_DELIVERY, [row for row, _ in cases] * 2
    )
    outcomes = rows_of(
        notification.ingest_backlog(deliveries_df, accounts, store),
        "offset_no",
        "outcome",
        "channel",
    )
    assert [row[1:] for row in outcomes] == [expected for _, expected in cases]
    assert set(
        values_of(
            notification.ingest_backlog(deliveries_df, accounts, store), "outcome"
        )
    ) == {"DUPLICATE"}
    assert values_of(store.notifications(), "alert_id") == [uid(10), uid(11), uid(91)]
    assert (
        store.ledger().count(),
        store.parked.read().count(),
        store.waiting().count(),
    ) == (5, 2, 0)
    for df, rules in [
        (store.ledger(), constraints.ledger_constraints()),
        (store.notifications(), constraints.notification_constraints(store.alerts())),
    ]:
        assert not any(values_of(constraints.with_violations(df, rules), "violations"))


def test_parked_alert_is_recovered_when_account_exists(spark, accounts, store):
    rows = [
        delivery(0, 10, holder=7, details=[("b", "2"), ("a", "1")]),
        delivery(1, 11, holder=8),
    ]
    notification.ingest_backlog(
        make_dataframe(spark, schemas.ALERT_DELIVERY, rows), accounts, store
    )
    outcomes_df = store.recover(make_dataframe(spark, schemas.ACCOUNT, [account(7)]))
    assert rows_of(outcomes_df, "outcome", "customer_id") == [
        ("RECOVERED", uid(1007)),
        ("STILL_UNKNOWN", None),
    ]
    assert rows_of(store.alerts(), "alert_id", "details_json") == [
        (uid(10), '{"a":"1","b":"2"}')
    ]
    assert values_of(store.waiting(), "alert_id") == [uid(11)]


def test_notifier_routes_malformed_records_to_dlq_and_deduplicates_redeliveries(
    feed, store, topics
):
    # The malformed payload is synthetic.
    feed(
        [
            record(0, b"poison", ALERT_TOPIC),
            alert_record(1, 10),
            alert_record(2, 11, holder=7),
        ]
    )
    feed(
        [
            alert_record(3, 10, holder=2),
            alert_record(4, 11, holder=2),
            alert_record(5, 90),
        ]
    )
    assert rows_of(store.ingested.read(), "alert_id", "offset_no") == [
        (uid(10), 1),
        (uid(11), 4),
    ]
    assert rows_of(published(topics), "alert_id", "record_key") == [
        (uid(10), uid(1001)),
        (uid(11), uid(1002)),
    ]
    assert values_of(topics.read(ALERT_DLQ_TOPIC), "payload") == [b"poison"]


def test_origin_order_is_preserved_across_micro_batches(feed, store):
    def origin_headers(offset):
        return {
            "headers": headers(
                [("origin.partition", b"0"), ("origin.offset", b"%d" % offset)]
            )
        }

    records = [
        {**alert_record(0, 10), **origin_headers(9)},
        {**alert_record(1, 10, holder=2), **origin_headers(3)},
    ]
    feed(records, by_origin=True, batch_records=1)
    assert values_of(store.notifications(), "customer_id") == [uid(1002)]


def test_write_fails_after_three_attempts_and_recovers_on_restart(feed, store, topics):
    with failing_writes("/ingested/", times=2):
        feed([alert_record(0, 10)])
    with failing_writes(NOTIFICATION_TOPIC) as failures, pytest.raises(
        StreamingQueryException
    ):
        feed([alert_record(1, 11)])
    assert len(failures) == 3
    assert (store.notifications().count(), published(topics).count()) == (2, 1)
    feed([])
    assert values_of(published(topics), "notification_id") == values_of(
        store.notifications(), "notification_id"
    )


def test_reingest_dead_letters_does_not_duplicate_notifications(
    spark, accounts, store, topics
):
    dead_letters = [
        {**alert_record(0, 10), "topic": ALERT_DLQ_TOPIC},
        record(1, b"\xff", ALERT_DLQ_TOPIC),
    ]
    dlq_df = make_dataframe(spark, schemas.RECORD, dead_letters)
    runs = [
        values_of(
            notification.reingest_dead_letters(dlq_df, accounts, store, topics),
            "outcome",
        )
        for _ in "12"
    ]
    assert runs == [["INGESTED", "STILL_BROKEN"], ["DUPLICATE", "STILL_BROKEN"]]
    assert values_of(topics.read(ALERT_DLQ_TOPIC), "payload") == [b"\xff"]
    rewrites.compact(store.ingested)
    assert [store.publish(topics), store.publish(topics)] == [1, 0]


def test_expired_notifications_are_not_republished(spark, accounts, store, topics):
    store.ingest(
        make_dataframe(spark, schemas.ALERT_DELIVERY, [delivery(0, 10)]), accounts
    )
    assert store.publish(topics, START) == 1
    topic_table = topics.table(NOTIFICATION_TOPIC)
    expire_records(topic_table, STANDARD_POLICY, START + timedelta(days=4))
    for folder in rewrites.list_retired_folders(topic_table):
        shutil.rmtree(folder)
    assert store.publish(topics) == 0


def test_load_alert_table_is_idempotent(spark, accounts, tmp_path):
    deliveries_df = make_dataframe(
        spark, schemas.ALERT_DELIVERY, [delivery(0, 10), delivery(1, 11, holder=7)]
    )
    first_load_df = notification.load_alert_table(
        deliveries_df, accounts, str(tmp_path), START
    )
    assert first_load_df.count() == 1
    assert_same_rows(
        notification.load_alert_table(deliveries_df, accounts, str(tmp_path)),
        first_load_df,
    )


def test_published_notifications_are_partitioned_by_customer(spark, data_root):
    data_dir = data_root / "sf0.01"
    events_df = alerts.notification_publish(spark, str(data_dir))
    assert_same_rows(
        events_df.drop("partition_no"),
        run_sql(alerts_sql.PUBLISHED_NOTIFICATION_CONTENT, data_dir),
    )
    key_partitions = set(rows_of(events_df, "record_key", "partition_no"))
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for _, partition in key_partitions} == {0, 1, 2}


def test_deduplication_handles_out_of_order_input_and_crashes(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    deduplicator = FirstDeliveries(spark, f"{tmp_path}/firsts")

    def run_stream():
        deliveries_df = stream_table(
            spark, str(tmp_path), "alert_deliveries", max_files=1
        )
        deduplicator.start(deliveries_df, f"{tmp_path}/checkpoint").awaitTermination()

    for chunk in shuffle_and_split(
        pq.read_table(data_dir / "alert_deliveries.parquet"), 3
    ):
        add_file(tmp_path, "alert_deliveries", chunk)
    with failing_writes("/firsts/"), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    uncommit_last_batch(tmp_path / "checkpoint")
    run_stream()
    assert_same_rows(
        deduplicator.read(), run_sql(alerts_sql.ALERT_DEDUPE_STREAM, data_dir)
    )

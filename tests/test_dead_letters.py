"""Tests for dead-letter queue writes and replay. Payloads and error messages are synthetic."""

import pytest

from tellerwatch.jobs.notification import dead_letter_failures
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    RETRY_SUFFIX,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators import consumption, dead_letters
from tellerwatch.sources import schemas
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TopicStore
from tests.builders import at, headers, record, uid
from tests.support import make_dataframe, rows_of, values_of

DLQ = TRANSACTION_TOPIC + DEAD_LETTER_SUFFIX
RETRY = TRANSACTION_TOPIC + RETRY_SUFFIX


def failure(offset, causes, payload=b"bytes", attempts=()):
    cause_chain = [
        {"error_class": name, "message": message, "payload": cause_payload}
        for name, message, cause_payload in causes
    ]
    attempt_headers = headers(
        (dead_letters.DELIVERY_ATTEMPT_HEADER, value) for value in attempts
    )
    return record(
        offset,
        payload,
        ALERT_TOPIC,
        partition_no=2,
        headers=attempt_headers,
        causes=cause_chain,
        failed_at=at(1.9),
    )


def dead_letter_record(offset, source_topic=TRANSACTION_TOPIC):
    dlq_headers = (
        headers([("dlq.original.topic", source_topic.encode())])
        if source_topic
        else None
    )
    return record(offset, b"\xff%d" % offset, DLQ, headers=dlq_headers)


def sent(replay, topic=TRANSACTION_TOPIC):
    return [
        row[1]
        for row in rows_of(
            replay.topics.read(topic).dropna(subset="payload"), "offset_no", "payload"
        )
    ]


def position(replay):
    return values_of(consumption.positions(replay.commits.read()), "next_offset")


def test_dead_letter_has_original_payload_and_eight_text_headers(spark, tmp_path):
    causes = [
        ("Wrapper", "outer", None),
        ("x.DeserializationException", "one\ntwo\r" + "😀" * 2000, b"\x00\xff"),
    ]
    rows = [
        failure(4242, [*causes, ("Deepest", "inner", None)], None, [b"\0\0\0\3"]),
        failure(7, causes[:1], None),
    ]
    topics = TopicStore(spark, str(tmp_path))
    missing_payload = dead_letter_failures(
        make_dataframe(spark, schemas.CONSUMER_FAILURE, rows * 2), topics
    )
    (dlq_record,) = topics.read(ALERT_TOPIC + DEAD_LETTER_SUFFIX).collect()
    assert (dlq_record.record_key, dlq_record.payload) == (uid(1), b"\x00\xff")
    assert [(header.key, header.value.decode()) for header in dlq_record.headers] == [
        ("dlq.original.topic", ALERT_TOPIC),
        ("dlq.original.partition", "2"),
        ("dlq.original.offset", "4242"),
        ("dlq.error.class", "x.DeserializationException"),
        ("dlq.error.message", "one two " + "😀" * 504),
        ("dlq.failed.at", "2025-03-09T02:00:01Z"),
        ("dlq.consumer.group", "notifier"),
        ("dlq.attempts", "3"),
    ]
    assert values_of(missing_payload, "offset_no") == [7]


def test_root_cause_extraction_defaults_to_deepest_cause_and_one_attempt(spark):
    rows = [
        failure(
            0,
            [("Outer", "a", None), ("Inner", None, b"other")],
            attempts=[b"\0\0\0\5", b"\0\7"],
        ),
        failure(1, [], attempts=[b"\xff\xff\xff\xfe"]),
        failure(2, [(None, "b", None)], attempts=[b"\xff" * 12]),
    ]
    root_causes = dead_letters.extract_root_causes(
        make_dataframe(spark, schemas.CONSUMER_FAILURE, rows)
    )
    assert rows_of(root_causes, "offset_no", "error_class", "attempts") == [
        (0, "Inner", 1),
        (1, None, -2),
        (2, None, 1),
    ]

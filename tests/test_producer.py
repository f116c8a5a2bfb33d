"""Tests for producer counters across micro-batches, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tellerwatch.jobs.transactions import is_publishable
from tellerwatch.names import TRANSACTION_TOPIC
from tellerwatch.plans.load_tests import producer_stream
from tellerwatch.sources import schemas
from tellerwatch.sources.inputs import stream_table
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.producer import Producer
from tests.builders import transaction
from tests.support import (
    add_file,
    failing_writes,
    uncommit_last_batch,
    make_dataframe,
    rows_of,
    values_of,
)

OVERSIZED_RECORDS = [("k", "x" * 512)]


def test_is_publishable_checks_metadata_utf8_size_and_required_fields(spark):
    metadata = [
        None,
        [],
        [("k" * 512, None)],
        [("é", "é" * 255)],
        [("é", "é" * 255), ("a", None)],
        OVERSIZED_RECORDS,
    ]
    rows = [
        *(transaction(n, metadata=entries) for n, entries in enumerate(metadata)),
        transaction(9, currency=None),
    ]
    publishable_df = make_dataframe(spark, schemas.TRANSACTION_RECORD, rows).where(
        is_publishable(512)
    )
    assert values_of(publishable_df, "offset_no") == [0, 1, 2, 3]


def test_counters_match_topic_across_batches_and_restarts(spark, tmp_path):
    topics = TopicStore(spark, f"{tmp_path}/topics")
    reports = []

    def run_producer():
        transactions_df = stream_table(spark, str(tmp_path), "bank_txns", max_files=1)
        return Producer(topics, f"{tmp_path}/producer").run(
            transactions_df, reports.append
        )

    add_file(
        tmp_path,
        "bank_txns",
        [transaction(0), transaction(1, metadata=OVERSIZED_RECORDS), transaction(2)],
    )
    with failing_writes("/send_counts/"), pytest.raises(StreamingQueryException):
        run_producer()
    add_file(tmp_path, "bank_txns", [transaction(3, metadata=OVERSIZED_RECORDS)])
    assert (run_producer(), reports) == ((1, 2, 2), [(0, 2, 1), (1, 2, 2)])

    uncommit_last_batch(tmp_path / "producer" / "checkpoint")
    add_file(tmp_path, "bank_txns", [transaction(4)])
    assert (run_producer(), reports[2:]) == ((2, 3, 2), [(1, 2, 2), (2, 3, 2)])
    assert values_of(topics.read(TRANSACTION_TOPIC), "offset_no") == [0, 1, 2]


def test_run_with_no_input_reports_zero_counts(spark, tmp_path):
    add_file(
        tmp_path,
        "bank_txns",
        [transaction(0, amount="1.50"), transaction(1, metadata=OVERSIZED_RECORDS)],
    )
    assert rows_of(producer_stream(spark, str(tmp_path))) == [
        (1, 0, 0, 0, 0, 0),
        (2, 1, 1, 1, 1, 1.5),
    ]

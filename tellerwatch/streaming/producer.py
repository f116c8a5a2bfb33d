"""Streaming transaction producer with live counters of successful and failed sends."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tellerwatch.jobs.transactions import build_transaction_messages
from tellerwatch.names import POSITION_COLUMNS, PRODUCER
from tellerwatch.sources.scratch import materialize
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TARGET_TOPIC_COLUMN, TopicStore
from tellerwatch.streaming.runner import parse_batch_number, start_foreach_batch

log = logging.getLogger(__name__)

MAX_METADATA_BYTES = 512
SEND_METRICS = "sends"

_LAST_REPORT_SECONDS = 60


class SendCounters(NamedTuple):
    """Cumulative send counts up to and including a micro-batch. Counts start at 0 and are never reset."""

    batch_no: int = -1
    sent: int = 0
    failed: int = 0


def log_counters(counters: SendCounters) -> None:
    """Log the send counters. This is the default `report` callback."""
    log.info("producer after batch %d: %d sent, %d failed", *counters)


class Producer:
    """Publishes each transaction in a stream to the transaction topic exactly once, keyed by account.

    A send fails if a required field is null or the metadata exceeds `max_metadata_bytes`; the record is dropped and the
    stream continues. Outcomes are counted in the same pass that encodes the records. Each micro-batch's counts are
    stored under its batch label in `path`, next to the checkpoint, so the counters match the topic after any restart.
    """

    def __init__(
        self,
        topics: TopicStore,
        path: str,
        max_metadata_bytes: int | None = MAX_METADATA_BYTES,
    ) -> None:
        self._topics = topics
        self._checkpoint = f"{path}/checkpoint"
        self._counts = Table(
            topics.spark,
            f"{path}/send_counts",
            "batch_no bigint, sent bigint, failed bigint",
        )
        self._max_metadata_bytes = max_metadata_bytes

    def counters(self) -> SendCounters:
        """Return the cumulative counters from the persisted per-batch counts."""
        totals = (
            self._counts.read()
            .agg(F.max("batch_no"), F.sum("sent"), F.sum("failed"))
            .first()
        )
        return SendCounters() if totals[0] is None else SendCounters(*totals)

    def run(
        self,
        transactions: DataFrame,
        report: Callable[[SendCounters], object] = log_counters,
        every: str | None = None,
    ) -> SendCounters:
        """Publish all available transactions and stop, or keep running with the trigger interval `every`.

        Calls `report` with the cumulative counters after each micro-batch. Per-batch counts are also exposed in the
        query progress as the observed metrics `sends`.
        """
        messages = build_transaction_messages(
            transactions, self._max_metadata_bytes
        ).observe(SEND_METRICS, *_send_count_columns())
        streams = self._topics.spark.streams
        listener = _LiveCounters(self.counters(), report)
        streams.addListener(listener)
        try:
            start_foreach_batch(
                messages, self._send, self._checkpoint, every, name=listener.query_name
            ).awaitTermination()
            listener.has_ended.wait(_LAST_REPORT_SECONDS)
        finally:
            streams.removeListener(listener)
        return self.counters()

    def _send(self, messages: DataFrame, batch_label: str) -> None:
        observation = Observation()
        encoded_df = materialize(
            messages.observe(observation, *_send_count_columns()).where(
                F.col(TARGET_TOPIC_COLUMN).isNotNull()
            )
        )
        self._topics.send(encoded_df, POSITION_COLUMNS, batch_label)
        counts = SendCounters(
            parse_batch_number(batch_label), **observation.get
        )._asdict()
        counts_df = self._topics.spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(n) for name, n in counts.items()}
        )
        self._counts.append(counts_df, batch_label)


class _LiveCounters(StreamingQueryListener):
    """Accumulates one query's observed metrics, without double-counting batches replayed after a crash."""

    def __init__(
        self, counters: SendCounters, report: Callable[[SendCounters], object]
    ) -> None:
        self.query_name = f"{PRODUCER}-{uuid.uuid4()}"
        self.has_ended = threading.Event()
        self._run_id = None
        self._counters = counters
        self._report = report

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        previous = self._counters
        if (
            progress.runId != self._run_id
            or SEND_METRICS not in progress.observedMetrics
        ):
            return
        if progress.batchId > previous.batch_no:
            sent, failed = (
                progress.observedMetrics[SEND_METRICS][name]
                for name in ("sent", "failed")
            )
            self._counters = SendCounters(
                progress.batchId, previous.sent + sent, previous.failed + failed
            )
        self._report(self._counters)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.has_ended.set()


def _send_count_columns() -> tuple[Column, Column]:
    return F.count(TARGET_TOPIC_COLUMN).alias("sent"), F.count_if(
        F.col(TARGET_TOPIC_COLUMN).isNull()
    ).alias("failed")

"""Run the detector and notifier in sequence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.jobs.store import Store
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    DETECTOR,
    NOTIFIER,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators.fraud_rules import DEFAULT_SETTINGS, DetectorSettings
from tellerwatch.sources import payloads
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.segments import BATCH_RECORDS
from tellerwatch.streaming import consumer
from tellerwatch.streaming.detector import Detector
from tellerwatch.streaming.notifier import Notifier


@dataclass(frozen=True)
class Services:
    """Runs the detector and notifier as consumer groups on a `store`, with at most `step_records` per micro-batch.

    Offsets are committed after each micro-batch. `accounts` is called for each micro-batch, and the detector reads
    `topic`. Every method is safe to interrupt and retry.
    """

    store: Store
    accounts: Callable[[], DataFrame]
    settings: DetectorSettings = DEFAULT_SETTINGS
    idle: timedelta | None = None
    step_records: int = BATCH_RECORDS
    now: datetime | None = None
    topic: str = TRANSACTION_TOPIC

    def detector(self) -> Detector:
        """Create a detector that keeps its checkpoint and offsets in the store."""
        topics = self.store.topics
        checkpoint = self.store.checkpoint(DETECTOR)
        return Detector(
            topics,
            checkpoint,
            self.settings,
            topic=self.topic,
            idle=self.idle,
            **self._shared(),
        )

    def notifier(self, by_origin: bool = False) -> Notifier:
        """Create a notifier that keeps its checkpoint and offsets in the store."""
        store = self.store
        checkpoint = self.store.checkpoint(NOTIFIER)
        return Notifier(
            store.alerts,
            store.topics,
            self.accounts,
            checkpoint,
            by_origin=by_origin,
            **self._shared(),
        )

    def detect(self, max_batches: int | None = None) -> int:
        """Drain the transaction topic from the committed offsets, and return the number of micro-batches run.

        A detector without history first replays the records before those offsets, without raising alerts.
        """
        self._adopt_positions()
        return consumer.drain_backlog(self.detector(), self.store.topics, max_batches)

    def notify(self, max_batches: int | None = None) -> int:
        """Drain the alert topic from the committed offsets, and return the number of micro-batches run."""
        self._adopt_positions()
        return consumer.drain_backlog(self.notifier(), self.store.topics, max_batches)

    def catch_up(self) -> int:
        """Drain both topics until neither consumer group lags, and return the number of micro-batches run."""
        return self.detect() + self.notify()

    def recover_from_poison(self) -> None:
        """Catch up, replay decodable transaction dead letters and discard the rest, then catch up again."""
        self.catch_up()
        dlq_topic = TRANSACTION_TOPIC + DEAD_LETTER_SUFFIX
        self.store.replay().run(
            dlq_topic,
            target=TRANSACTION_TOPIC,
            must_decode_as=payloads.TRANSACTION,
            now=self.now,
        )
        self.catch_up()

    def _shared(self) -> dict[str, object]:
        return {
            "batch_records": self.step_records,
            "commits": self.store.commits,
            "now": self.now,
        }

    def _adopt_positions(self) -> None:
        """Clamp both groups' offsets once, before either runs, because the detector writes to the notifier's topic."""
        marker = HadoopPath(
            self.store.spark, self.store.checkpoint("positions-adopted")
        )
        if not marker.exists():
            for stream in (self.detector(), self.notifier()):
                consumer.clamp_inherited_offsets(stream, self.store.topics)
            marker.write_text("")


def detect_and_notify(
    records: DataFrame,
    accounts: DataFrame,
    path: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    batch_records: int = BATCH_RECORDS,
    now: datetime | None = None,
) -> DataFrame:
    """Process a file stream of raw transactions into published notifications, storing all data under `path`.

    Returns the `notification_totals`. The two stages communicate only through the alert topic and have separate
    checkpoints, so the pipeline can be stopped and restarted at any point.
    """
    store = Store(records.sparkSession, path)
    services = Services(
        store, lambda: accounts, settings, step_records=batch_records, now=now
    )
    services.detector().run(records)
    services.notifier(by_origin=True).run(store.topics.read_stream(ALERT_TOPIC))
    return notification_totals(store)


def notification_totals(store: Store) -> DataFrame:
    """Count stored notifications and distinct customers by rule, severity and channel."""
    return (
        store.alerts.ingested.read()
        .groupBy("rule_name", "severity", "channel")
        .agg(
            F.count("*").alias("notifications"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )

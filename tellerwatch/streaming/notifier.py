"""Streaming notifier with exactly-once processing of alerts that are delivered at least once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.functions.headers import origin_position
from tellerwatch.jobs.notification import AlertStore
from tellerwatch.jobs.transactions import dead_letter_malformed
from tellerwatch.names import ALERT_TOPIC, POSITION_COLUMNS
from tellerwatch.operators.picks import first_per_key
from tellerwatch.sources import payloads
from tellerwatch.sources.scratch import materialize
from tellerwatch.sources.segments import BATCH_RECORDS, SEGMENT
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TopicStore
from tellerwatch.streaming.ordered import OrderedStream
from tellerwatch.streaming.runner import start_foreach_batch, with_retries
from tellerwatch.streaming.updates import UpdateLog

WRITE_RETRIES = 2
RETRY_PAUSE_SECONDS = 1.0

_ORIGIN_COLUMNS = ("origin_partition", "origin_offset")
_FIRST_DELIVERY_SCHEMA = """
    alert_id string, partition_no int, offset_no bigint, txn_id string, account_id string, rule_name string,
    severity string, detected_at timestamp, deliveries bigint, positions bigint
"""


class Notifier(OrderedStream):
    """Turns raw alert records into stored alerts and notifications, outbound events and dead letters.

    `accounts` is called for each micro-batch to pick up changes to the account table. `by_origin` orders records by
    their source transaction's partition and offset. This preserves the detector's order even when different keys have
    spread an alert across partitions.
    """

    topic = ALERT_TOPIC

    def __init__(
        self,
        store: AlertStore,
        topics: TopicStore,
        get_accounts: Callable[[], DataFrame],
        checkpoint: str,
        *,
        by_origin: bool = False,
        batch_records: int = BATCH_RECORDS,
        commits: Table | None = None,
        now: datetime | None = None,
    ) -> None:
        self.group = store.group
        self.order = (
            (*_ORIGIN_COLUMNS, *POSITION_COLUMNS) if by_origin else POSITION_COLUMNS
        )
        super().__init__(topics.spark, checkpoint, batch_records, commits, now)
        self._store = store
        self._topics = topics
        self._accounts = get_accounts

    def _own(self, records: DataFrame) -> DataFrame:
        origin_columns = dict(zip(_ORIGIN_COLUMNS, origin_position(), strict=True))
        return records.where(F.col("topic") == self.topic).withColumns(origin_columns)

    def _prepare(self, records: DataFrame) -> DataFrame:
        return payloads.clear_accepted_payloads(
            payloads.decode(records, payloads.ALERT), "headers"
        )

    def _write(self, batch_df: DataFrame, label: str) -> DataFrame:
        # Materialize first: Spark recomputes all columns of a micro-batch on each use, and most uses need only a few.
        materialized_df = with_retries(
            lambda: materialize(batch_df), WRITE_RETRIES, RETRY_PAUSE_SECONDS
        )

        def write_batch() -> None:
            deliveries = dead_letter_malformed(
                materialized_df, self._topics, self.topic, self.group, label, self.now
            )
            alerts = deliveries.drop("record_key", "headers")
            self._store.ingest(
                alerts, self._accounts(), label, self.now, [SEGMENT, *self.order]
            )
            self._store.publish(self._topics, self.now)

        with_retries(write_batch, WRITE_RETRIES, RETRY_PAUSE_SECONDS)
        return materialized_df


class FirstDeliveries:
    """Tracks each alert's first delivery, with counts of its `deliveries` and distinct `positions`.

    There is no watermark, so alert IDs are never evicted from state. Positions (partition and offset) are deduplicated
    in separate state because their number per alert is unbounded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.updates = UpdateLog(spark, path, _FIRST_DELIVERY_SCHEMA, ["alert_id"])

    def read(self) -> DataFrame:
        """Return the first deliveries as of the last completed micro-batch."""
        return self.updates.read()

    def start(
        self, deliveries: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Update the table from a stream of decoded deliveries, which may arrive out of order."""
        df = deliveries.drop("details")
        deduplicated_df = df.dropDuplicates(list(POSITION_COLUMNS)).withColumn(
            "positions", F.lit(1)
        )
        combined_df = df.withColumn("deliveries", F.lit(1)).unionByName(
            deduplicated_df, allowMissingColumns=True
        )
        aggregations = {
            "deliveries": F.count("deliveries"),
            "positions": F.count("positions"),
        }
        first_deliveries = first_per_key(
            combined_df, ["alert_id"], POSITION_COLUMNS, **aggregations
        )
        return start_foreach_batch(
            first_deliveries, self.updates.add, checkpoint, every, "update"
        )

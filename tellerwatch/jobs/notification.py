"""Store alerts with their notifications and publish the notification events."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    NOTIFICATION_TOPIC,
    NOTIFIER,
    POSITION_COLUMNS,
)
from tellerwatch.operators import dead_letters, ingestion
from tellerwatch.operators.picks import first_per_key
from tellerwatch.sources import payloads, schemas
from tellerwatch.sources.bucketed import BucketedTable
from tellerwatch.sources.scratch import materialize, prefilter_by_batch, scratch_scope
from tellerwatch.sources.tables import Outbox, Table
from tellerwatch.sources.topics import TopicStore

log = logging.getLogger(__name__)

ALERT_ROW_SCHEMA = """
    alert_id string, txn_id string, account_id string, rule_name string, severity string, details_json string,
    detected_at timestamp, created_at timestamp
"""
_INGESTED_ALERT_SCHEMA = f"""
    {ALERT_ROW_SCHEMA}, consumer_group string, topic string, partition_no int, offset_no bigint,
    notification_id string, customer_id string, channel string, status string
"""
_PARKED_DELIVERY_SCHEMA = f"{schemas.ALERT_DELIVERY}, topic string, place string"


class _Ledger(Outbox, BucketedTable):
    """Table of ingested alerts, bucketed for id lookups and used as an outbox to publish each batch once."""


class AlertStore:
    """A consumer group's idempotency ledger, alert table and notification table.

    The processed marker, alert and notification are one-to-one, so they are written atomically as a single row and
    the three tables are views over it. Deliveries for unknown accounts get no marker and are parked until `recover`
    succeeds.

    The ledger never expires, so it is bucketed by alert id to avoid shuffling it on each batch. `earlier_markers` is
    a ledger that predates the store; the first ingestion copies the group's ids from it into a bucketed table too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        earlier_markers: DataFrame | None = None,
        group: str = NOTIFIER,
    ) -> None:
        self.group = group
        self.ingested = _Ledger(
            spark, f"{path}/ingested", _INGESTED_ALERT_SCHEMA, "alert_id"
        )
        self.parked = BucketedTable(
            spark, f"{path}/parked", _PARKED_DELIVERY_SCHEMA, "place"
        )
        inherited_path = f"{path}/inherited/{quote(group, safe='')}"
        self._inherited = BucketedTable(
            spark, inherited_path, "alert_id string", "alert_id"
        )
        self._earlier_markers = earlier_markers

    def ledger(self) -> DataFrame:
        """Return all processed markers, including `earlier_markers`."""
        markers = self.ingested.read().select(
            F.col("alert_id").alias("event_id"),
            "consumer_group",
            "topic",
            *POSITION_COLUMNS,
            F.col("created_at").alias("processed_at"),
        )
        return (
            markers
            if self._earlier_markers is None
            else markers.unionByName(self._earlier_markers)
        )

    def alerts(self) -> DataFrame:
        """Return the alert table."""
        return self.ingested.read().select(
            "alert_id",
            "txn_id",
            "account_id",
            "rule_name",
            "severity",
            "details_json",
            "detected_at",
            "created_at",
        )

    def notifications(self) -> DataFrame:
        """Return the notification table."""
        return self.ingested.read().select(
            "notification_id",
            "alert_id",
            "customer_id",
            "channel",
            "status",
            "created_at",
        )

    def waiting(self) -> DataFrame:
        """Return the parked deliveries whose alert has not been ingested yet."""
        return self.unprocessed(self.parked.read().drop("place"))

    def unprocessed(self, alerts: DataFrame) -> DataFrame:
        """Return the `alerts` that have no processed marker for this group."""
        return alerts.join(
            self._marked_among(alerts, alerts.count()), "alert_id", "left_anti"
        )

    @scratch_scope()
    def ingest(
        self,
        deliveries: DataFrame,
        accounts: DataFrame,
        label: str | None = None,
        now: datetime | None = None,
        order_by: Sequence[str] = POSITION_COLUMNS,
    ) -> DataFrame:
        """Store the new alerts in `deliveries` and return the inserted rows.

        Deliveries with a known account are deduplicated by alert id, keeping the first by `order_by`. If there is
        no `topic` column, it defaults to the alert topic.
        """
        if "topic" not in deliveries.columns:
            deliveries = deliveries.withColumn("topic", F.lit(ALERT_TOPIC))
        enriched = materialize(ingestion.with_account_holder(deliveries, accounts))
        total_count, matched_count = enriched.agg(
            F.count("*"), F.count_if("is_known")
        ).first()
        deduplicated = first_per_key(enriched.where("is_known"), ["alert_id"], order_by)
        new_alerts = deduplicated.join(
            self._marked_among(enriched, total_count), "alert_id", "left_anti"
        )
        rows = ingestion.with_notification(ingestion.to_alert_rows(new_alerts, now))
        label = self.ingested.append(
            rows.withColumn("consumer_group", F.lit(self.group)), label
        )

        if matched_count < total_count:
            unmatched = enriched.where(~F.col("is_known")).withColumn(
                "place", F.concat_ws(":", "topic", *POSITION_COLUMNS)
            )
            already_parked = self.parked.read_matching(
                unmatched, total_count - matched_count
            ).select("place")
            self.parked.append(
                unmatched.dropDuplicates(["place"]).join(
                    already_parked, "place", "left_anti"
                ),
                label,
            )
        return self.ingested.read_batches(label)

    def recover(self, accounts: DataFrame, now: datetime | None = None) -> DataFrame:
        """Retry each waiting alert's first delivery against `accounts` and report it as RECOVERED or STILL_UNKNOWN."""
        retries = materialize(
            first_per_key(self.waiting(), ["alert_id"], [*POSITION_COLUMNS, "topic"])
        )
        account_holders = materialize(
            prefilter_by_batch(retries.select("account_id"), accounts)
        )
        recovered = self.ingest(retries, account_holders, now=now).select(
            "alert_id", "customer_id", "channel"
        )
        outcome = F.when(F.col("channel").isNull(), "STILL_UNKNOWN").otherwise(
            "RECOVERED"
        )
        return retries.join(recovered, "alert_id", "left").select(
            "alert_id", "account_id", outcome.alias("outcome"), "customer_id", "channel"
        )

    def publish(self, topics: TopicStore, now: datetime | None = None) -> int:
        """Publish one event, keyed by customer, for each unpublished notification."""
        published_count = 0
        for label in self.ingested.pending():
            events = self.ingested.read_batches(label).select(
                *POSITION_COLUMNS,
                "alert_id",
                F.col("customer_id").alias("record_key"),
                payloads.encode(payloads.NOTIFICATION).alias("payload"),
            )
            published_count += topics.append(
                NOTIFICATION_TOPIC, events, [*POSITION_COLUMNS, "alert_id"], label, now
            )
            self.ingested.mark_forwarded(label)
        return published_count

    def _marked_among(self, alerts: DataFrame, alert_count: int) -> DataFrame:
        stored = self.ingested.read_matching(alerts, alert_count)
        processed_ids = stored.where(F.col("consumer_group") == self.group).select(
            "alert_id"
        )
        if self._earlier_markers is not None:
            self._inherited.append(
                ingestion.get_processed_markers(self._earlier_markers, self.group),
                "markers",
            )
        return processed_ids.union(self._inherited.read_matching(alerts, alert_count))


def ingest_backlog(
    deliveries: DataFrame,
    accounts: DataFrame,
    store: AlertStore,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest decoded deliveries and return the outcome of each."""
    previous_ledger = store.ledger()
    ingested = store.ingest(deliveries, accounts, now=now)
    return ingestion.classify_deliveries(
        deliveries, previous_ledger, ingested, store.group
    )


def reingest_dead_letters(
    records: DataFrame,
    accounts: DataFrame,
    store: AlertStore,
    topics: TopicStore,
    now: datetime | None = None,
) -> DataFrame:
    """Reingest the dead-lettered alerts in `records` and return the outcome of each.

    STILL_BROKEN payloads are written back to the dead-letter topic in `topics`, without duplicates on reruns.
    """
    dlq_topic = ALERT_TOPIC + DEAD_LETTER_SUFFIX
    dlq_records = records.where(F.col("topic") == dlq_topic)
    decoded = materialize(
        payloads.clear_accepted_payloads(payloads.decode(dlq_records, payloads.ALERT))
    )
    new_dlq_records = dead_letters.rebuild_dead_letters(
        payloads.get_malformed_records(decoded),
        topics.read(dlq_topic),
        store.group,
        now,
    )
    topics.append(dlq_topic, new_dlq_records, POSITION_COLUMNS, now=now)
    deliveries = payloads.well_formed(decoded)
    malformed = payloads.get_malformed_records(decoded).select(
        *POSITION_COLUMNS, F.lit("STILL_BROKEN").alias("outcome")
    )
    return malformed.unionByName(
        ingest_backlog(deliveries, accounts, store, now), allowMissingColumns=True
    )


def load_alert_table(
    deliveries: DataFrame, accounts: DataFrame, path: str, now: datetime | None = None
) -> DataFrame:
    """Append new alerts with a known account to the alert table at `path` and return the table."""
    table = Table(deliveries.sparkSession, path, ALERT_ROW_SCHEMA)
    alerts = first_per_key(
        ingestion.with_account_holder(deliveries, accounts).where("is_known"),
        ["alert_id"],
        POSITION_COLUMNS,
    )
    table.append(
        ingestion.to_alert_rows(alerts.join(table.read(), "alert_id", "left_anti"), now)
    )
    return table.read()


def dead_letter_failures(
    failures: DataFrame,
    topics: TopicStore,
    label: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write the notifier's failures to the alert dead-letter topic and return those skipped for a null payload."""
    diagnosed = materialize(
        dead_letters.extract_root_causes(failures).drop("causes", "headers")
    )
    dlq_records = dead_letters.build_dead_letters(
        diagnosed.where(F.col("payload").isNotNull()), NOTIFIER
    )
    topics.append(
        ALERT_TOPIC + DEAD_LETTER_SUFFIX,
        dlq_records,
        ["failed_at", "topic", *POSITION_COLUMNS],
        label,
        now,
    )
    missing_payload = diagnosed.where(F.col("payload").isNull())
    if skipped_count := missing_payload.count():
        log.error(
            "%d failed records have no bytes left and could not be dead-lettered",
            skipped_count,
        )
    return missing_payload

"""Publish transactions to a topic and decode them from topic records."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of
from tellerwatch.functions.headers import origin_headers
from tellerwatch.functions.text import byte_length
from tellerwatch.names import DEAD_LETTER_SUFFIX, POSITION_COLUMNS, TRANSACTION_TOPIC
from tellerwatch.operators import dead_letters, traffic
from tellerwatch.operators.skew import ensure_parallelism
from tellerwatch.sources import payloads
from tellerwatch.sources.rewrites import save_snapshot
from tellerwatch.sources.scratch import materialize, scratch_scope
from tellerwatch.sources.topics import TARGET_TOPIC_COLUMN, TopicStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SendReport:
    """Counts of sent and failed transactions, plus the rows rejected for a missing required field."""

    sent: int
    failed: int
    unsent: DataFrame


def publish_transactions(
    transactions: DataFrame, topics: TopicStore, label: str | None = None
) -> SendReport:
    """Append transaction records to the transaction topic, keyed by account and ordered by partition and offset.

    Both totals reuse the count already needed to assign offsets. Publishing with a previously used `label` sends
    nothing.
    """
    counts = topics.send(
        build_transaction_messages(transactions), POSITION_COLUMNS, label
    )
    report = SendReport(
        counts[TRANSACTION_TOPIC], counts[None], transactions.where(~is_publishable())
    )
    log.info("published transactions: %d sent, %d failed", report.sent, report.failed)
    return report


def build_transaction_messages(
    transactions: DataFrame, max_metadata_bytes: int | None = None
) -> DataFrame:
    """Convert transactions to messages keyed by account. Unpublishable transactions get a null target topic.

    Each message keeps its original timestamp and carries its source position in the headers.
    """
    fields = (
        payloads.TRANSACTION
        if "geo_region" in transactions.columns
        else payloads.TRANSACTION_V1
    )
    return transactions.select(
        F.when(is_publishable(max_metadata_bytes), TRANSACTION_TOPIC).alias(
            TARGET_TOPIC_COLUMN
        ),
        *POSITION_COLUMNS,
        "record_ts",
        F.col("account_id").alias("record_key"),
        payloads.encode(fields).alias("payload"),
        origin_headers().alias("headers"),
    )


def is_publishable(max_metadata_bytes: int | None = None) -> Column:
    """Check that required fields are non-null and metadata keys and values fit the optional UTF-8 byte limit."""
    has_required_fields = all_of(
        F.col(field.column).isNotNull()
        for field in payloads.TRANSACTION
        if field.required
    )
    if max_metadata_bytes is None:
        return has_required_fields
    metadata_strings = F.concat(F.map_keys("metadata"), F.map_values("metadata"))
    return has_required_fields & (
        byte_length(F.array_join(metadata_strings, "")) <= max_metadata_bytes
    )


@scratch_scope()
def decode_transactions(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode raw records of any schema version into a table with the latest schema, quarantining malformed ones.

    Returns the two tables, `path`/transactions and `path`/quarantine, which together hold every record.
    """
    decoded = materialize(
        payloads.clear_accepted_payloads(
            payloads.decode(ensure_parallelism(records), payloads.TRANSACTION)
        )
    )
    quarantined = save_snapshot(
        payloads.get_malformed_records(decoded), f"{path}/quarantine"
    )
    accepted = decoded.where(payloads.is_well_formed()).drop(
        "payload", "headers", "bad_field"
    )
    return save_snapshot(accepted, f"{path}/transactions"), quarantined


def dead_letter_malformed(
    decoded: DataFrame,
    topics: TopicStore,
    source_topic: str,
    group: str,
    label: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write malformed records to the source's dead-letter topic, then return the well-formed records.

    A failed write raises, so a consumer never advances past a record that has not been persisted. `decoded` is read
    several times, so it should be materialized.
    """
    dlq_records = dead_letters.build_malformed_dead_letters(
        payloads.get_malformed_records(decoded), group, now
    )
    if count := topics.append(
        source_topic + DEAD_LETTER_SUFFIX, dlq_records, POSITION_COLUMNS, label, now
    ):
        log.warning(
            "%s moved %d records of %s to its dead-letter topic",
            group,
            count,
            source_topic,
        )
    return payloads.well_formed(decoded)


@scratch_scope()
def build_load_table(
    accounts: DataFrame,
    count: int,
    path: str,
    seed: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Write `count` synthetic transactions to `path` and return them, ready for publishing or rule evaluation."""
    return save_snapshot(
        traffic.generate_transactions(accounts, count, seed, now), path
    )

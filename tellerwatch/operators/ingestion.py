"""Idempotent alert ingestion that produces exactly one notification per alert.

Alerts are delivered at least once. For deduplication, the *ledger* stores one marker per consumer group and
processed alert. Markers never expire, because a dead letter can be replayed weeks later.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.ids import name_based_uuid
from tellerwatch.functions.json_text import to_sorted_json
from tellerwatch.functions.times import timestamp_literal
from tellerwatch.names import NOTIFIER, POSITION_COLUMNS
from tellerwatch.operators.picks import first_per_key
from tellerwatch.operators.skew import salted_join
from tellerwatch.sources.bucketed import MAX_LITERAL_KEYS, build_key_filter
from tellerwatch.sources.scratch import (
    fits_broadcast,
    prepare_lookup,
    measure_size,
    materialize,
)

INGESTED = "INGESTED"
DUPLICATE = "DUPLICATE"
UNKNOWN_ACCOUNT = "UNKNOWN_ACCOUNT"


def first_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `alert_id`, keeping the partition, offset and `columns` of the first delivery."""
    return first_per_key(
        deliveries.select("alert_id", *POSITION_COLUMNS, *columns),
        ["alert_id"],
        POSITION_COLUMNS,
    )


def get_processed_markers(ledger: DataFrame, group: str = NOTIFIER) -> DataFrame:
    """Return a consumer group's ledger markers as `alert_id` and `processed_at`."""
    return ledger.where(F.col("consumer_group") == group).select(
        F.col("event_id").alias("alert_id"), "processed_at"
    )


def with_account_holder(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account holder's `customer_id` and an `is_known` flag. Frozen and closed accounts count as known.

    The account table is first filtered to the referenced ids. A small set of ids is pushed down as a predicate,
    which prunes files and pages if the table is bucketed or sorted by id. A larger set is broadcast for a single
    table scan. A set too large to broadcast uses a sort-merge join on the distinct ids, which has no key skew
    and avoids shuffling a bucketed table.
    """
    holders = accounts.select(
        "account_id", "customer_id", F.lit(True).alias("is_known")
    )
    account_ids = alerts.select("account_id").distinct()
    id_count, size = measure_size(account_ids)
    if not fits_broadcast(alerts.sparkSession, id_count, size):
        matched_holders = holders.join(
            account_ids.hint("merge"), "account_id", "left_semi"
        )
        joined = salted_join(
            alerts, matched_holders, ["account_id"], POSITION_COLUMNS, "left"
        )
    elif id_count <= MAX_LITERAL_KEYS:
        joined = alerts.join(
            F.broadcast(holders.where(build_key_filter(account_ids))),
            "account_id",
            "left",
        )
    else:
        joined = alerts.join(
            F.broadcast(holders.join(F.broadcast(account_ids), "account_id")),
            "account_id",
            "left",
        )
    return joined.fillna({"is_known": False})


def find_unknown_account_alerts(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find alerts for unknown accounts. These accounts are rare, so the anti join uses only distinct ids."""
    unknown_ids = (
        alerts.select("account_id").distinct().join(accounts, "account_id", "left_anti")
    )
    return alerts.join(prepare_lookup(unknown_ids), "account_id", "left_semi")


def to_alert_rows(alerts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert alerts to alert table rows by serializing `details` to JSON and adding `created_at`."""
    return alerts.withColumns(
        {
            "details_json": to_sorted_json(F.col("details")),
            "created_at": timestamp_literal(now),
        }
    ).drop("details")


def notification_channel(severity: Column) -> Column:
    """Map severity to a notification channel: SMS for HIGH, PUSH for MEDIUM and EMAIL otherwise."""
    return (
        F.when(severity == "HIGH", "SMS")
        .when(severity == "MEDIUM", "PUSH")
        .otherwise("EMAIL")
    )


def with_notification(alerts: DataFrame) -> DataFrame:
    """Add the notification id, channel and status to each alert."""
    return alerts.withColumns(
        {
            "notification_id": name_based_uuid(
                F.lit("notification:"), F.col("alert_id")
            ),
            "channel": notification_channel(F.col("severity")),
            "status": F.lit("SENT"),
        }
    )


def classify_deliveries(
    deliveries: DataFrame,
    previous_ledger: DataFrame,
    ingested: DataFrame,
    group: str = NOTIFIER,
) -> DataFrame:
    """Classify each delivery's outcome using the ledger from before a run and the rows the run `ingested`.

    A delivery that precedes the ingested one, or whose alert still has no marker, can only have failed because
    its account was unknown, so there is no need to read the account table again.
    """
    stored = ingested.select(
        "alert_id",
        F.struct(*POSITION_COLUMNS).alias("_ingested_at"),
        "customer_id",
        "channel",
    )
    processed = stored.unionByName(
        get_processed_markers(previous_ledger, group).select("alert_id"),
        allowMissingColumns=True,
    )
    deduplicated = materialize(
        deliveries.select(*POSITION_COLUMNS, "alert_id").distinct()
    )
    joined = salted_join(
        deduplicated,
        processed.withColumn("_marked", F.lit(True)),
        ["alert_id"],
        POSITION_COLUMNS,
        "left",
    )
    is_ingested = F.struct(*POSITION_COLUMNS) == F.col("_ingested_at")
    is_unknown = F.col("_marked").isNull() | (
        F.struct(*POSITION_COLUMNS) < F.col("_ingested_at")
    )
    return joined.select(
        *POSITION_COLUMNS,
        "alert_id",
        F.when(is_ingested, INGESTED)
        .when(is_unknown, UNKNOWN_ACCOUNT)
        .otherwise(DUPLICATE)
        .alias("outcome"),
        F.when(is_ingested, F.col("customer_id")).alias("customer_id"),
        F.when(is_ingested, F.col("channel")).alias("channel"),
    )

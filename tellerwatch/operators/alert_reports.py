"""Reports on delivered alerts, the ledger and published notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import micros_between, utc_day
from tellerwatch.names import NOTIFICATION_CHANNELS, NOTIFIER, POSITION_COLUMNS
from tellerwatch.operators.ingestion import (
    first_deliveries,
    get_processed_markers,
    find_unknown_account_alerts,
)
from tellerwatch.operators.percentiles import exact_percentiles
from tellerwatch.operators.picks import top_per_key
from tellerwatch.sources.scratch import prepare_lookup, materialize


def find_unprocessed_alerts(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find alerts with no processed marker, for the notifier and every other consumer group in the ledger.

    Alerts are joined to their markers once, and only the missing consumer groups are exploded into rows.
    """
    groups = F.collect_set("consumer_group")
    all_groups = ledger.agg(F.array_union(groups, F.array(F.lit(NOTIFIER)))).scalar()
    processed = ledger.groupBy(F.col("event_id").alias("alert_id")).agg(
        groups.alias("handled_by")
    )
    alerts = first_deliveries(deliveries, "severity", "detected_at")
    pending_groups = F.array_except(all_groups, F.coalesce("handled_by", F.array()))
    with_pending_groups = alerts.join(processed, "alert_id", "left").withColumn(
        "owing", pending_groups
    )
    return with_pending_groups.select(
        F.explode("owing").alias("consumer_group"), *alerts.columns
    )


def find_missing_accounts(deliveries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find unknown accounts referenced by alerts and summarize the alert backlog for each."""
    per_alert = (
        find_unknown_account_alerts(deliveries, accounts)
        .dropDuplicates(list(POSITION_COLUMNS))
        .groupBy("account_id", "alert_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.bool_or(F.col("severity") == "HIGH").alias("is_high"),
            F.min("detected_at").alias("first"),
            F.max("detected_at").alias("last"),
        )
    )
    return per_alert.groupBy("account_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("alerts"),
        F.count_if("is_high").alias("high_alerts"),
        F.min("first").alias("first_detected_at"),
        F.max("last").alias("last_detected_at"),
    )


def get_latest_alerts_per_account(alerts: DataFrame, k: int) -> DataFrame:
    """Return the latest `k` alerts per account with their rank in `recency`, breaking ties by alert ID."""
    return top_per_key(
        alerts, ["account_id"], [F.desc("detected_at"), F.asc("alert_id")], k, "recency"
    )


def find_duplicate_alerts(deliveries: DataFrame) -> DataFrame:
    """Find alerts that repeat an earlier alert's transaction and rule under a new ID, which the ledger can't detect."""
    alerts = materialize(
        first_deliveries(deliveries, "txn_id", "rule_name", "account_id", "detected_at")
    )
    originals = (
        alerts.groupBy("txn_id", "rule_name")
        .agg(
            F.min(F.struct("detected_at", "alert_id")).alias("original"),
            F.count("*").alias("alerts"),
        )
        .where(F.col("alerts") > 1)
    )
    return (
        alerts.join(prepare_lookup(originals), ["txn_id", "rule_name"])
        .where(F.col("alert_id") != F.col("original.alert_id"))
        .select(
            "alert_id",
            "txn_id",
            "rule_name",
            "account_id",
            F.col("original.alert_id").alias("original_alert_id"),
            micros_between(F.col("original.detected_at"), F.col("detected_at")).alias(
                "gap_us"
            ),
        )
    )


def summarize_ingest_delays(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute exact detection-to-processing delay percentiles and ingested/pending counts per UTC day and severity."""
    keys = ["detected_day", "severity"]
    delay = F.col("delay_us")
    histogram = materialize(
        first_deliveries(deliveries, "severity", "detected_at")
        .join(get_processed_markers(ledger), "alert_id", "left")
        .withColumn("detected_day", utc_day(F.col("detected_at")))
        .withColumn(
            "delay_us", micros_between(F.col("detected_at"), F.col("processed_at"))
        )
        .groupBy(*keys, delay)
        .count()
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum(F.when(delay.isNotNull(), F.col("count")).otherwise(0)).alias("ingested"),
        F.sum(F.when(delay.isNull(), F.col("count")).otherwise(0)).alias("waiting"),
    )
    percentiles = {"p50_us": 50, "p99_us": 99, "max_us": 100}
    return totals.join(
        exact_percentiles(histogram, keys, "delay_us", "count", percentiles),
        keys,
        "left",
    )


def notification_counts(notifications: DataFrame) -> DataFrame:
    """Count notifications per alert and channel, and add a grand total row with the alert ID ALL."""
    rollup_key = F.explode(F.array("alert_id", F.lit("ALL"))).alias("alert_id")
    empty_total = notifications.sparkSession.range(1, numPartitions=1).select(
        F.lit("ALL").alias("alert_id")
    )
    channel_counts = [
        F.count_if(F.col("channel") == name).alias(name.lower())
        for name in NOTIFICATION_CHANNELS
    ]
    return (
        notifications.select(rollup_key, "channel")
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("alert_id")
        .agg(F.count("channel").alias("notifications"), *channel_counts)
    )


def reconcile_notifications(ledger: DataFrame, notifications: DataFrame) -> DataFrame:
    """Find alerts whose notification is LOST, DUPLICATED or UNEXPECTED (published without a processed marker)."""
    expected = get_processed_markers(ledger).withColumn("is_event", F.lit(False))
    events = notifications.select("alert_id", F.lit(True).alias("is_event"))
    counts = (
        expected.unionByName(events, allowMissingColumns=True)
        .groupBy("alert_id")
        .agg(
            F.count_if("is_event").alias("published"),
            F.max("processed_at").alias("processed_at"),
        )
    )
    finding = (
        F.when(F.col("processed_at").isNull(), "UNEXPECTED")
        .when(F.col("published") == 0, "LOST")
        .when(F.col("published") > 1, "DUPLICATED")
    )
    return counts.select(
        "alert_id", finding.alias("finding"), "published", "processed_at"
    ).dropna(subset="finding")

"""Backtests and audits of the fraud rules and their input traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.times import utc_day
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators.components import connected_components
from tellerwatch.operators.fraud_rules import (
    AMOUNT_RULE,
    DEFAULT_SETTINGS,
    VELOCITY_RULE,
    DetectorSettings,
)
from tellerwatch.operators.percentiles import approximate_quantiles
from tellerwatch.operators.picks import top_per_key
from tellerwatch.operators.velocity import (
    count_by_arrival_order,
    count_by_event_time,
    with_arrival_counts,
)
from tellerwatch.sources.scratch import prepare_lookup, materialize

_TRANSACTION_CONTENT_COLUMNS = (
    "account_id",
    "amount",
    "currency",
    "txn_type",
    "channel",
    "merchant_id",
    "event_time",
)

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def late_record_impact(
    records: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return records for which the live velocity rule and an event-time backfill give different results."""
    projected = records.select(*POSITION_COLUMNS, "record_key", "record_ts", "txn_id")
    live = count_by_arrival_order(projected, settings.window_seconds).withColumnRenamed(
        "window_count", "arrival_count"
    )
    counts = count_by_event_time(
        materialize(live), settings.window_seconds
    ).withColumnRenamed("window_count", "time_count")
    fires_live = settings.velocity_fires("arrival_count")
    return (
        counts.where(fires_live != settings.velocity_fires("time_count"))
        .withColumn(
            "effect", F.when(fires_live, "LIVE_ONLY").otherwise("BACKFILL_ONLY")
        )
        .drop("record_ts")
    )


def sweep_settings(
    records: DataFrame,
    thresholds: Sequence[int],
    limits: Sequence[int],
    windows: Sequence[int],
) -> DataFrame:
    """Count alerts and alerted accounts for each amount threshold and each (velocity limit, window) pair."""
    amount_threshold = F.explode(F.lit(list(thresholds)).cast("array<int>"))
    velocity_limit = F.explode(F.lit(list(limits)).cast("array<int>"))
    window = F.explode(F.lit(list(windows)).cast("array<int>"))
    amount_rule = {
        "rule_name": F.lit(AMOUNT_RULE),
        "window_seconds": F.lit(0),
        "threshold": amount_threshold,
    }
    velocity_rule = {"rule_name": F.lit(VELOCITY_RULE), "window_seconds": window}
    setting_keys = ["rule_name", "threshold", "window_seconds"]

    amount_candidates = records.where(F.col("amount") > min(thresholds, default=0))
    amount_matches = amount_candidates.withColumns(amount_rule).where(
        F.col("amount") > F.col("threshold")
    )
    per_window = records.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        "account_id",
        window.alias("window_seconds"),
    )
    velocity_matches = (
        count_by_arrival_order(
            per_window, F.col("window_seconds"), keys=["record_key", "window_seconds"]
        )
        .where(F.col("window_count").isin(*limits))
        .withColumns(
            {
                "rule_name": F.lit(VELOCITY_RULE),
                "threshold": F.col("window_count").cast("int"),
            }
        )
    )
    alerts_per_account = (
        amount_matches.select(*setting_keys, "account_id")
        .unionByName(velocity_matches.select(*setting_keys, "account_id"))
        .groupBy(*setting_keys, "account_id")
        .count()
    )
    zero_count_row = records.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("count")
    )
    settings_grid = zero_count_row.withColumns(amount_rule).unionByName(
        zero_count_row.withColumns(velocity_rule).withColumn(
            "threshold", velocity_limit
        )
    )
    return (
        alerts_per_account.unionByName(settings_grid, allowMissingColumns=True)
        .groupBy(*setting_keys)
        .agg(F.sum("count").alias("alerts"), F.count("account_id").alias("accounts"))
    )


def evaluate_rules(
    records: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute precision and recall against `confirmed_fraud` for each rule and for either rule firing.

    All records feed the velocity rule, but only labelled records count towards the metrics.
    """
    projected = records.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        "confirmed_fraud",
        settings.amount_fires().alias("is_large"),
    )
    amount_fires = F.col("is_large")
    velocity_fires = settings.velocity_fires()
    is_fraud = F.col("confirmed_fraud")
    confusion_matrices = [
        F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count_if(fires & is_fraud).alias("true_pos"),
            F.count_if(fires & ~is_fraud).alias("false_pos"),
            F.count_if(~fires & is_fraud).alias("false_neg"),
            F.count_if(~fires & ~is_fraud).alias("true_neg"),
        )
        for rule_name, fires in {
            AMOUNT_RULE: amount_fires,
            VELOCITY_RULE: velocity_fires,
            "EITHER": amount_fires | velocity_fires,
        }.items()
    ]
    true_positives = F.col("true_pos")
    return (
        with_arrival_counts(projected, settings.window_seconds)
        .agg(F.array(*confusion_matrices).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "precision_share",
            F.try_divide(true_positives, true_positives + F.col("false_pos")),
        )
        .withColumn(
            "recall_share",
            F.try_divide(true_positives, true_positives + F.col("false_neg")),
        )
    )


def repeated_transactions(records: DataFrame) -> DataFrame:
    """Find duplicate transactions and flag those with conflicting content.

    Duplicates are rare, so ids are counted first and full rows are compared only for duplicated ids.
    """
    duplicate_ids = prepare_lookup(
        records.groupBy("txn_id").count().where(F.col("count") > 1).select("txn_id")
    )
    first_position = F.min(F.struct(*POSITION_COLUMNS))
    content = F.struct(*_TRANSACTION_CONTENT_COLUMNS)
    epoch_ms = F.unix_millis("record_ts")
    return (
        records.join(duplicate_ids, "txn_id", "left_semi")
        .groupBy("txn_id")
        .agg(
            F.count("*").alias("copies"),
            first_position["partition_no"].alias("first_partition"),
            first_position["offset_no"].alias("first_offset"),
            (F.max(epoch_ms) - F.min(epoch_ms)).alias("spread_ms"),
            (F.min(content) != F.max(content)).alias("conflicting"),
        )
    )


def calibrate_threshold(
    records: DataFrame, alert_rates_per_mille: Sequence[int]
) -> DataFrame:
    """Estimate the amount threshold that yields each target alert rate, per channel and overall (ALL)."""
    amounts = records.select(
        F.explode(F.array("channel", F.lit("ALL"))).alias("channel"), "amount"
    )
    quantiles = approximate_quantiles(
        amounts, ["channel"], "amount", [1000 - rate for rate in alert_rates_per_mille]
    )
    return quantiles.select(
        "channel",
        (1000 - F.col("per_mille")).alias("per_mille"),
        F.col("measured").alias("records"),
        F.col("amount").alias("threshold"),
    )


def find_hot_keys(records: DataFrame, threshold_percent: int = 2) -> DataFrame:
    """Find keys that account for more than `threshold_percent` of a UTC day's keyed records, with exact counts."""
    key_counts = (
        _select_keys_by_day(records)
        .groupBy("record_day", "record_key")
        .agg(F.count("*").alias("key_records"))
    )
    daily_totals = (
        _select_keys_by_day(records)
        .groupBy("record_day")
        .agg(F.count("*").alias("day_records"))
    )
    # Fewer than 100 / p keys can each exceed p percent, so the top-N filter cannot drop a hot key.
    candidates = top_per_key(
        key_counts,
        ["record_day"],
        [F.desc("key_records")],
        100 // threshold_percent,
        "place",
    )
    return (
        candidates.join(daily_totals, "record_day")
        .where(F.col("key_records") * 100 > F.col("day_records") * threshold_percent)
        .select("record_day", "record_key", "day_records", "key_records")
    )


def estimate_key_growth(records: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct key counts for each UTC day.

    The window functions run over one fixed-size HyperLogLog sketch per day rather than individual records.
    """
    daily_sketches = (
        _select_keys_by_day(records)
        .groupBy("record_day")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(F.xxhash64("record_key"), _SKETCH_LOG_SIZE).alias("keys"),
        )
    )
    day_window = Window.orderBy(F.unix_date("record_day"))
    return daily_sketches.select(
        "record_day",
        "records",
        F.hll_sketch_estimate("keys").alias("day_keys"),
        F.hll_sketch_estimate(
            F.hll_union_agg("keys").over(day_window.rangeBetween(-6, 0))
        ).alias("week_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(day_window)).alias(
            "total_keys"
        ),
    )


def group_linked_accounts(
    records: DataFrame,
    accounts: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Group accounts flagged by the amount rule into cases using connected components.

    Accounts are linked by a shared customer, or by flagged payments to the same merchant on the same UTC day.
    Each customer and merchant-day is its own node, so n accounts that share one need n edges rather than n^2.
    """
    flagged = records.where(settings.amount_fires()).select(
        "account_id", "merchant_id", utc_day(F.col("record_ts"))
    )
    payments = materialize(flagged.toDF("account_id", "merchant_id", "day").distinct())
    flagged_accounts = payments.select("account_id").distinct()

    account_node = F.concat(F.lit("account:"), "account_id")
    merchant_day_node = F.concat(F.lit("merchant:"), "day", F.lit(":"), "merchant_id")
    merchant_edges = payments.where(F.col("merchant_id").isNotNull()).select(
        account_node, merchant_day_node
    )
    customer_edges = flagged_accounts.join(accounts, "account_id").select(
        account_node, F.concat(F.lit("customer:"), "customer_id")
    )
    components = connected_components(
        merchant_edges.union(customer_edges).toDF("left", "right")
    )

    labelled = flagged_accounts.withColumn("node", account_node).join(
        components, "node", "left"
    )
    members = materialize(
        labelled.select(
            "account_id", F.coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(prepare_lookup(groups), "component").drop("component")


def _select_keys_by_day(records: DataFrame) -> DataFrame:
    keyed_records = records.where(F.col("record_key").isNotNull())
    return keyed_records.select(
        utc_day(F.col("record_ts")).alias("record_day"), "record_key"
    )

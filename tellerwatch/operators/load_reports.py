"""Load test reports. A *stage* is one run at one target rate, and a *message* is one message id within a stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import (
    micros_between,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.operators.percentiles import approximate_quantiles, exact_percentiles
from tellerwatch.sources.scratch import materialize

LATENCY_TARGET_US = 200_000

STAGE_KEYS = ["run_id", "target_rate"]
MESSAGE_KEYS = [*STAGE_KEYS, "message_id"]


def to_message_events(probes: DataFrame) -> DataFrame:
    """Convert SENT and CONSUMED probes to message events with either `sent_at` or `read_at` set."""
    return probes.where(F.col("outcome").isin("SENT", "CONSUMED")).select(
        *MESSAGE_KEYS,
        F.when(F.col("outcome") == "SENT", F.col("ts")).alias("sent_at"),
        F.when(F.col("outcome") == "CONSUMED", F.col("ts")).alias("read_at"),
    )


def aggregate_earliest_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest send and read time per message. Partial results can be merged by aggregating again."""
    return events.groupBy(*MESSAGE_KEYS).agg(
        F.min("sent_at").alias("sent_at"),
        F.min("read_at").alias("read_at"),
        *extra_aggs,
    )


def latency() -> Column:
    """Return the microseconds from first send to first read. Clock skew can make this negative."""
    return micros_between(F.col("sent_at"), F.col("read_at")).alias("latency_us")


def with_latency_finding(
    messages: DataFrame, target_us: int = LATENCY_TARGET_US
) -> DataFrame:
    """Add `latency_us` and, for sent messages, a `finding`: LOST if not yet read, SLOW if the target was missed."""
    finding = F.when(F.col("read_at").isNull(), "LOST").when(
        latency() >= target_us, "SLOW"
    )
    return messages.withColumns(
        {
            "finding": F.when(F.col("sent_at").isNotNull(), finding),
            "latency_us": latency(),
        }
    )


def stage_report(probes: DataFrame, target_us: int = LATENCY_TARGET_US) -> DataFrame:
    """Report throughput, exact p99 latency and whether the latency target is met for each stage."""
    messages = aggregate_earliest_events(
        to_message_events(probes), F.max("sent_at").alias("last_sent_at")
    )
    histogram = materialize(
        messages.where(F.col("sent_at").isNotNull())
        .groupBy(*STAGE_KEYS, latency())
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first"),
            F.max("last_sent_at").alias("last"),
        )
    )
    duration_seconds = seconds_between(F.min("first"), F.max("last"))
    totals = histogram.groupBy(*STAGE_KEYS).agg(
        F.sum("messages").alias("sent"),
        F.sum(
            F.when(F.col("latency_us").isNotNull(), F.col("messages")).otherwise(0)
        ).alias("measured"),
        F.try_divide(F.sum("messages"), duration_seconds).alias("throughput"),
    )
    percentiles = exact_percentiles(
        histogram, STAGE_KEYS, "latency_us", "messages", {"p99_us": 99, "max_us": 100}
    )
    return totals.join(percentiles, STAGE_KEYS, "left").withColumn(
        "meets_target", F.col("p99_us") < target_us
    )


def latency_quantiles(
    probes: DataFrame, quantiles_per_mille: Sequence[int]
) -> DataFrame:
    """Compute approximate latency quantiles per target rate across all runs."""
    latencies = aggregate_earliest_events(to_message_events(probes)).select(
        "target_rate", latency()
    )
    quantiles = approximate_quantiles(
        latencies, ["target_rate"], "latency_us", quantiles_per_mille
    )
    return quantiles.select("target_rate", "per_mille", "measured", "latency_us")


def reconcile_deliveries(probes: DataFrame) -> DataFrame:
    """Count messages per stage that were delivered once, lost, duplicated or read without a matching send.

    Identical probe rows count as a single read.
    """
    read_event = F.when(F.col("outcome") == "CONSUMED", F.struct("ts", "error_text"))
    messages = probes.groupBy("message_id", *STAGE_KEYS).agg(
        F.bool_or(F.col("outcome") == "SENT").alias("was_sent"),
        F.min(read_event).alias("first_read"),
        F.max(read_event).alias("last_read"),
    )
    was_sent = F.col("was_sent")
    first_read = F.col("first_read")
    last_read = F.col("last_read")
    stage_counts = messages.groupBy(*STAGE_KEYS).agg(
        F.count_if(was_sent).alias("expected"),
        F.count_if(was_sent & (first_read == last_read)).alias("delivered_once"),
        F.count_if(was_sent & first_read.isNull()).alias("lost"),
        F.count_if(was_sent & (first_read != last_read)).alias("duplicated"),
        F.count_if(~was_sent & first_read.isNotNull()).alias("unexpected"),
    )
    return stage_counts.withColumn(
        "passed", (F.col("lost") == 0) & (F.col("duplicated") == 0)
    )


def send_totals(probes: DataFrame) -> DataFrame:
    """Count successful and failed send attempts per run and second, with running totals."""
    attempts = probes.where(F.col("outcome").isin("SENT", "FAILED")).distinct()
    counts_per_second = attempts.groupBy(
        "run_id", time_bucket_start(time_bucket(F.col("ts"), 1), 1).alias("second_ts")
    ).agg(
        F.count_if(F.col("outcome") == "SENT").alias("sent"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed"),
    )
    runs = ordered_groups(materialize(counts_per_second), ["run_id"], ["second_ts"])
    return runs.running_sum(sent_total=F.col("sent"), failed_total=F.col("failed"))

"""Queries on metrics: dashboards, alert rules, incidents and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.jobs.reports import export_soak_samples
from tellerwatch.operators import alerting, dashboards, incidents, metrics, trends
from tellerwatch.operators.series import step_start
from tellerwatch.plans.context import create_work_dir
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.streaming.monitoring import AlertMonitor, TopicRates


def cluster_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster dashboard metrics per site: brokers, replication, lag, heap and message rates."""
    return dashboards.cluster_panels(_read_metric_samples(spark, data_dir))


def consumer_group_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's total lag, member count and highest-lag partition per topic."""
    return dashboards.consumer_groups(_read_metric_samples(spark, data_dir))


def service_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service dashboard gauges per step: heap usage, CPU percentage and client lag."""
    return dashboards.service_gauges(_read_metric_samples(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute request and send rates, adjusted for counter resets."""
    return dashboards.service_rates(_read_metric_samples(spark, data_dir))


def http_latency_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's p99 request latency from its histogram buckets."""
    return dashboards.request_latency(
        _read_metric_samples(spark, data_dir), 0.99, "p99_seconds"
    )


def rebalance_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute windows with repeated consumer group membership changes and report their peak lag."""
    return dashboards.rebalance_storms(_read_metric_samples(spark, data_dir))


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's root file system usage ratio per step."""
    usage = metrics.disk_usage(_read_metric_samples(spark, data_dir))
    return usage.select(
        "site", "series", step_start(), F.col("value").alias("used_share")
    )


def dlq_backlog_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records retained in each dead-letter topic per step."""
    depths = metrics.dead_letter_depth(_read_metric_samples(spark, data_dir))
    return depths.select(
        "site", "topic", step_start(), F.col("value").alias("depth"), "partition_count"
    )


def topic_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each topic's produce rate from a stream of offset samples."""
    work_dir = create_work_dir(spark)
    rates = TopicRates(spark, work_dir)
    rates.start(
        stream_table(spark, data_dir, "metric_samples"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return rates.read()


def broker_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending and fired alert episodes for the six cluster health rules."""
    return alerting.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerting.CLUSTER_RULES
    )


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending and fired alert episodes for the two consumer lag rules."""
    return alerting.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerting.LAG_RULES
    )


def disk_full_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes for root file system usage above 70%. Alerts fire after five minutes."""
    return alerting.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerting.DISK_RULES
    )


def certificate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes for certificates that have expired or expire within 14 days."""
    return alerting.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerting.CERTIFICATE_RULES
    )


def dlq_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes for non-empty dead-letter topics. Alerts fire after 30 minutes."""
    return alerting.evaluate_alert_rules(
        _read_metric_samples(spark, data_dir), alerting.BACKLOG_RULES
    )


def monitoring_rules_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all twelve alert rules over a stream of samples and return the episodes that fired."""
    work_dir = create_work_dir(spark)
    monitor = AlertMonitor(spark, work_dir, alerting.STANDARD_RULES)
    monitor.start(
        stream_table(spark, data_dir, "metric_samples"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return monitor.read().where(F.col("fired_at").isNotNull())


def alert_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize firing counts and durations per rule and site, to assess recovery and tune pending periods."""
    return alerting.summarize_episodes(
        alerting.evaluate_alert_rules(
            _read_metric_samples(spark, data_dir), alerting.STANDARD_RULES
        )
    )


def firing_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firing series per alert name and step for the alert panel."""
    return incidents.firing_counts(_read_metric_samples(spark, data_dir))


def alert_notice_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial and repeat notification times for each group of firing alerts."""
    return incidents.notice_schedule(_read_metric_samples(spark, data_dir))


def incident_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate firing episodes with error logs by site and time for root cause analysis."""
    return incidents.error_context(
        _read_metric_samples(spark, data_dir),
        read_table(spark, data_dir, "container_logs"),
    )


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each root file system's usage trend and forecast the hours until the 70% alert threshold."""
    return trends.disk_forecast(_read_metric_samples(spark, data_dir))


def soak_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heap, broker log size and lag trends after warm-up to detect leaks and drift."""
    return trends.soak_drift(_read_metric_samples(spark, data_dir))


def soak_samples_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the soak test's five-minute samples to CSV and read them back with typed columns."""
    return export_soak_samples(
        _read_metric_samples(spark, data_dir), f"{create_work_dir(spark)}/soak_samples"
    )


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")

"""Queries on container logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.jobs.housekeeping import expire_logs
from tellerwatch.jobs.reports import export_error_tail
from tellerwatch.operators import log_templates, logs
from tellerwatch.plans.context import AS_OF, create_work_dir
from tellerwatch.sources import schemas
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.sources.tables import Table
from tellerwatch.streaming.operations import LogCollector


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream container logs into the structured log table and return its contents."""
    work_dir = create_work_dir(spark)
    collector = LogCollector(spark, f"{work_dir}/logs")
    collector.start(
        stream_table(spark, data_dir, "container_logs"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return collector.read().select(
        "site",
        "container",
        "service",
        "log_stream",
        "ts",
        "log_ts",
        "level",
        "logger",
        "log_line",
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write logs partitioned by day, apply 168-hour retention by event time, and report log volumes."""
    log_table = Table(
        spark, f"{create_work_dir(spark)}/logs", schemas.STRUCTURED_LOG, day_of="log_ts"
    )
    log_table.append(logs.parse_log_lines(_read_container_logs(spark, data_dir)))
    return expire_logs(log_table, AS_OF)


def service_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed ERROR and WARN lines from the three services for the log panel."""
    errors = logs.filter_service_errors(_read_container_logs(spark, data_dir))
    return errors.select(
        "site", "service", "container", "log_ts", "level", "logger", "message"
    )


def error_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each container's last 40 error lines from the past hour for a diagnostics bundle."""
    recent_errors = export_error_tail(
        _read_container_logs(spark, data_dir),
        f"{create_work_dir(spark)}/error_tail",
        AS_OF,
    )
    return recent_errors.select("site", "container", "recency", "ts", "log_line")


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates and count lines per template and service."""
    return log_templates.mine_templates(_read_container_logs(spark, data_dir))


def worker_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from worker logs, where names and locations also vary, and count lines per template."""
    return log_templates.mine_templates(read_table(spark, data_dir, "worker_logs"))


def _read_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_logs")

"""Operational monitoring streams: structured logs, dead-letter counts and load-test findings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerwatch.functions.times import timestamp_literal, utc_date, utc_day
from tellerwatch.operators import dead_letters, load_reports, logs
from tellerwatch.sources import schemas
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.tables import empty_dataframe
from tellerwatch.streaming.runner import start_foreach_batch, start_writer
from tellerwatch.streaming.updates import UpdateLog

_TRIAGE_SCHEMA = """
    topic string, original_topic string, error_class string, dead_letters bigint, payload_bytes bigint,
    first_ts timestamp, last_ts timestamp
"""
_FINDING_SCHEMA = "run_id bigint, target_rate int, message_id bigint, finding string, sent_at timestamp, latency_us bigint"
_CUTOFF_NAME_FORMAT = "%Y%m%dT%H%M%S.%f%z"


class LogCollector:
    """Stores container logs with each line's level, logger and event time, partitioned by event `day`.

    Spark's Parquet sink records the files of each completed micro-batch in its metadata log, so
    `spark.read.parquet(path)` returns every line exactly once, even if a crash leaves orphaned files.

    Every reader loads the metadata log, which lists all files ever written. With `sink_retention`, the sink drops
    older entries when it compacts the log, permanently hiding those files from readers. This is based on write time,
    so set it longer than the data retention period if lines may have future timestamps.
    """

    def __init__(
        self, spark: SparkSession, path: str, sink_retention: timedelta | None = None
    ) -> None:
        if sink_retention is not None and sink_retention < timedelta(seconds=1):
            raise ValueError("a file must stay in the log for at least a second")
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._sink_options = (
            {}
            if sink_retention is None
            else {"retention": f"{sink_retention.total_seconds():.0f}s"}
        )
        self._cutoffs = self._folder.child("_expired_before")

    def read(self) -> DataFrame:
        """Read the unexpired log lines, including their `day`. Expired partitions are pruned."""
        schema = StructType.fromDDL(f"{schemas.STRUCTURED_LOG}, day date")
        if not self._folder.exists():
            return empty_dataframe(self._spark, schema)
        lines = self._spark.read.schema(schema).parquet(self._folder.path)
        if (cutoff := self._cutoff()) is None:
            return lines
        return lines.where(
            (F.col("day") >= utc_date(cutoff))
            & (F.col("log_ts") >= timestamp_literal(cutoff))
        )

    def start(
        self, lines: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Parse a stream of log lines and write each one exactly once."""
        parsed_df = (
            logs.parse_log_lines(lines)
            .drop("message")
            .withColumn("day", utc_day(F.col("log_ts")))
        )
        writer = (
            parsed_df.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", self._folder.path)
        )
        return start_writer(
            lines.sparkSession, writer.options(**self._sink_options), checkpoint, every
        )

    def expire(self, now: datetime, retention: timedelta = logs.RETENTION) -> DataFrame:
        """Exclude lines older than `retention` from future `read` calls, and return a report of log volumes.

        Files are not moved or rewritten because the sink's metadata log references them. The stream can keep running.
        """
        cutoff = (now if now.tzinfo else now.replace(tzinfo=timezone.utc)).astimezone(
            timezone.utc
        ) - retention
        pre_expiry_df = self.read()
        marker = self._cutoffs.child(cutoff.strftime(_CUTOFF_NAME_FORMAT))
        if not marker.exists():
            marker.write_text("")
        return logs.expiry_report(pre_expiry_df, cutoff)

    def expired_folders(self) -> list[str]:
        """Return the paths of expired partitions. Once they are deleted, other readers must also filter on `day`."""
        cutoff_partition = (
            f"day={utc_date(cutoff)}" if (cutoff := self._cutoff()) else "day="
        )
        return [
            self._folder.child(name).path
            for name in self._folder.names()
            if "day=" <= name < cutoff_partition
        ]

    def _cutoff(self) -> datetime | None:
        return max(
            (
                datetime.strptime(name, _CUTOFF_NAME_FORMAT)
                for name in self._cutoffs.names()
            ),
            default=None,
        )


class DeadLetterTriage:
    """Running counts of dead letters by source topic and error class."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.updates = UpdateLog(
            spark, path, _TRIAGE_SCHEMA, ["topic", "original_topic", "error_class"]
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last micro-batch."""
        return self.updates.read()

    def start(
        self, records: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Count the dead letters in a stream of raw records. There is no watermark, so late data is never dropped.

        The grouping keys come from free-form header text and are unbounded, so only changed counts are written.
        """
        return start_foreach_batch(
            dead_letters.triage(records), self.updates.add, checkpoint, every, "update"
        )


class LatencyMonitor:
    """Tracks load-test messages that are slow or have not arrived."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        target_us: int = load_reports.LATENCY_TARGET_US,
    ) -> None:
        self.updates = UpdateLog(
            spark, path, _FINDING_SCHEMA, load_reports.MESSAGE_KEYS
        )
        self._target_us = target_us

    def read(self) -> DataFrame:
        """Return the findings as of the last micro-batch. LOST is cleared if the message turns out to be on time."""
        return self.updates.read().dropna(subset="finding")

    def start(
        self, probes: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Match send events to read events in a stream of probes.

        A streaming aggregation keeps two timestamps per message. Unlike a stream-stream join, it needs no watermark to
        report unmatched sends, and duplicate probes do not fan out. A message without a finding is written only if it
        also appeared in an earlier micro-batch, which may have reported a finding that needs clearing.
        """
        events = load_reports.to_message_events(probes).withColumn(
            "batch_time", F.current_timestamp()
        )
        batch_time_aggs = F.min("batch_time").alias("first_seen"), F.max(
            "batch_time"
        ).alias("last_seen")
        messages = load_reports.with_latency_finding(
            load_reports.aggregate_earliest_events(events, *batch_time_aggs),
            self._target_us,
        )
        should_emit = F.col("finding").isNotNull() | (
            F.col("first_seen") != F.col("last_seen")
        )
        return start_foreach_batch(
            messages.where(should_emit), self.updates.add, checkpoint, every, "update"
        )

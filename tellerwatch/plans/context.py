"""Shared constants and helpers for the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.scratch import scratch_folder
from tellerwatch.sources.segments import BATCH_RECORDS

# Fixed "current" time that keeps query results reproducible. Jobs receive it as an argument.
AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def create_work_dir(spark: SparkSession) -> str:
    """Create a shared working directory for the tables, topics and checkpoints of one query run."""
    return scratch_folder(spark, "run").path


def read_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read the archived records for the given topics."""
    return read_table(spark, data_dir, "topic_records").where(
        F.col("topic").isin(*topics)
    )


def get_batch_size(backlog: DataFrame) -> int:
    """Return the default micro-batch size limit, reduced if needed to split a small `backlog` into multiple batches."""
    return min(backlog.count() * 2 // 3 + 1, BATCH_RECORDS)

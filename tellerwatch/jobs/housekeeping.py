"""Retention jobs for stored topics and logs.

Expiry retires whole day partitions and rewrites only the retained rows of the partition containing the cutoff.
`rewrites.list_retired_folders` lists the retired folders; deleting them is left to the operator.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal, utc_date
from tellerwatch.operators import logs, retention
from tellerwatch.operators.retention import RetentionPolicy
from tellerwatch.sources import rewrites
from tellerwatch.sources.scratch import materialize
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TopicTable


def expire_records(table: Table, policy: RetentionPolicy, now: datetime) -> DataFrame:
    """Expire records past their topic's retention period and return a report of expired and retained records.

    Retained records are unchanged. The table may hold one or more topics. For day partitions too recent to expire,
    only positions and timestamps are read.
    """
    rewrites.recover_interrupted_rewrite(table)
    retention_days = policy.shortest_days(
        table.topic if isinstance(table, TopicTable) else None
    )
    cutoff_date = (
        date(1970, 1, 1)
        if retention_days is None
        else utc_date(now - timedelta(days=retention_days))
    )
    recent_records = table.read(F.col("day") > cutoff_date).drop("payload")
    all_records = table.read(F.col("day") <= cutoff_date).unionByName(
        recent_records, allowMissingColumns=True
    )
    report = materialize(retention.expiry_report(all_records, policy, now))
    rewrites.expire(table, policy.has_expired(timestamp_literal(now)), cutoff_date)
    return report


def expire_logs(
    table: Table, now: datetime, max_age: timedelta = logs.RETENTION
) -> DataFrame:
    """Expire structured log lines whose `log_ts` is older than `max_age` and return a volume report."""
    rewrites.recover_interrupted_rewrite(table)
    report = materialize(logs.expiry_report(table.read(), now - max_age))
    rewrites.expire(
        table,
        F.col("log_ts") < timestamp_literal(now - max_age),
        utc_date(now - max_age),
    )
    return report

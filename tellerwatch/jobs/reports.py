"""Export reports as human-readable files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tellerwatch.operators import logs, trends
from tellerwatch.sources import exports
from tellerwatch.sources.scratch import materialize

SOAK_SAMPLE_SCHEMA = "site string, step_ts timestamp, notifier_heap_mb double, broker_log_gb double, notifier_lag double"


def export_soak_samples(samples: DataFrame, path: str) -> DataFrame:
    """Write soak test samples as CSV to the new directory `path`, then read them back and return them."""
    exports.write_csv(
        trends.soak_samples(samples).sortWithinPartitions("site", "step_ts"), path
    )
    # `site` is never null, so a null here is a site named NA that was parsed as the CSV null value.
    return exports.read_csv(samples.sparkSession, path, SOAK_SAMPLE_SCHEMA).fillna(
        {"site": exports.CSV_NULL}
    )


def export_error_tail(log_lines: DataFrame, path: str, now: datetime) -> DataFrame:
    """Write each container's latest error lines, oldest first, as text to the new directory `path` and return them."""
    error_tail = materialize(logs.error_tail(log_lines, now))
    exports.write_text(
        error_tail,
        path,
        "log_line",
        folders=["site", "container"],
        order=["ts", "log_line"],
    )
    return error_tail

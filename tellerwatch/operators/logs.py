"""Container log parsing and reporting. Services write one JSON object per line; other containers write plain text."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import any_of, evaluate_once
from tellerwatch.functions.json_text import (
    if_json_string,
    parse_json_fields,
    fit_parser_limits,
)
from tellerwatch.functions.text import byte_length
from tellerwatch.functions.times import timestamp_literal, parse_rfc3339, utc_day
from tellerwatch.names import SERVICES
from tellerwatch.operators.picks import top_per_key

RETENTION = timedelta(hours=168)

_JSON_FIELDS = {"level": "level", "logger": "logger_name", "message": "message"}


def container_name() -> Column:
    """Return the container name without the leading slash added by the runtime."""
    return F.regexp_replace("container", r"\A/", "").alias("container")


def mentions_error() -> Column:
    """Check whether a line contains "error", "exception" or "fatal" (ASCII case-insensitive)."""
    return F.col("log_line").rlike("(?i)error|exception|fatal")


def parse_log_lines(logs_df: DataFrame) -> DataFrame:
    """Add `level`, `logger`, `message` and the event time `log_ts`. Supports batch and streaming DataFrames.

    No lines are dropped. If a line is not a JSON object or has an invalid timestamp, `log_ts` falls back to the
    collection time.
    """
    line = F.col("_json")
    json_fields = F.col("_members")
    prepared_df = logs_df.withColumns(
        {"container": container_name(), "_json": fit_parser_limits(F.col("log_line"))}
    )
    parsed_df = prepared_df.withColumn(
        "_members", parse_json_fields(line, ["timestamp", *_JSON_FIELDS.values()])
    )
    timestamped_df = evaluate_once(
        parsed_df,
        _members=json_fields,
        log_ts=F.coalesce(parse_rfc3339(json_fields["timestamp"]), "ts"),
    )
    string_cols = [
        if_json_string(json_fields[name], line, name).alias(column)
        for column, name in _JSON_FIELDS.items()
    ]
    return timestamped_df.select(*logs_df.columns, "log_ts", *string_cols)


def filter_service_errors(
    logs_df: DataFrame,
    services: Sequence[str] = SERVICES,
    levels: Sequence[str] = ("ERROR", "WARN"),
) -> DataFrame:
    """Return the parsed log lines from `services` whose level is in `levels`."""
    # Pre-filter to avoid needless parsing: a line can match only if it contains the level or a Unicode escape.
    is_candidate = any_of(F.col("log_line").contains(text) for text in (*levels, "\\u"))
    candidates_df = logs_df.where(F.col("service").isin(*services) & is_candidate)
    return parse_log_lines(candidates_df).where(F.col("level").isin(*levels))


def error_tail(
    logs_df: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(hours=1),
    k: int = 40,
) -> DataFrame:
    """Return the latest `k` error lines per container within the `lookback` window, ranked in `recency`."""
    recent_df = logs_df.where(
        F.col("ts").between(timestamp_literal(now - lookback), timestamp_literal(now))
        & mentions_error()
    )
    errors_df = recent_df.select("site", container_name(), "ts", "log_line")
    return top_per_key(
        errors_df,
        ["site", "container"],
        [F.desc("ts"), F.asc("log_line")],
        k,
        "recency",
    )


def expiry_report(parsed_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Report retained lines, expired lines and retained bytes per site, service and UTC event date."""
    is_retained = F.col("log_ts") >= timestamp_literal(cutoff)
    return parsed_df.groupBy(
        "site", "service", utc_day(F.col("log_ts")).alias("log_day")
    ).agg(
        F.count_if(is_retained).alias("kept"),
        F.count_if(~is_retained).alias("expired"),
        F.sum(byte_length(F.when(is_retained, F.col("log_line")))).alias("kept_bytes"),
    )

"""UTC timestamp arithmetic, formatting and parsing.

All calculations use Unix epoch values, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.text import full_match

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_RFC_3339 = rf"\A({_DATE_TIME}(?:\.[0-9]+)?)(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return `dt` as a timestamp literal, defaulting to the current time. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(timezone.utc)
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def utc_date(dt: datetime) -> date:
    """Return the UTC date of `dt`. Naive datetimes are treated as UTC."""
    return (dt.astimezone(timezone.utc) if dt.tzinfo else dt).date()


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add elapsed `seconds` to `ts`, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the `bucket_seconds`-wide time bucket containing `ts`, counted from the epoch."""
    return floor_div(F.unix_seconds(ts), bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.timestamp_seconds(bucket * bucket_seconds)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(time_bucket(ts, SECONDS_PER_HOUR), F.lit(24))


def iso_seconds(ts: Column) -> Column:
    """Format `ts` as an ISO 8601 string truncated to seconds, such as 2025-02-03T04:05:06Z."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.concat(F.translate(utc_text, " ", "T"), F.lit("Z"))


def parse_iso_seconds(text: Column) -> Column:
    """Parse a timestamp in the `iso_seconds` format. Return null for other formats and invalid timestamps."""
    return F.when(full_match(text, f"{_DATE_TIME}Z"), text.try_cast("timestamp"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with `Z` or an offset, truncated to microseconds. Return null for invalid input.

    The offset is applied manually because the standard allows up to 23:59, while Spark's cast only allows 18:00.
    """
    unadjusted_ts = F.concat(F.regexp_extract(text, _RFC_3339, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = (
        text.substr(-5, 2).try_cast("int") * SECONDS_PER_HOUR
        + text.substr(-2, 2).try_cast("int") * 60
    )
    correction = (
        F.when(text.endswith("Z"), 0)
        .when(text.substr(-6, 1) == "-", offset)
        .otherwise(-offset)
    )
    return plus_seconds(unadjusted_ts, correction)

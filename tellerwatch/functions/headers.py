"""Helpers for record headers, stored as (key, bytes) pairs. For duplicate keys, the last value takes precedence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.text import utf8_text

_ORIGIN_PARTITION = "origin.partition"
_ORIGIN_OFFSET = "origin.offset"


def header_bytes(name: str) -> Column:
    """Return the value of the last entry in the `headers` column whose key exactly matches `name`."""
    return F.try_element_at(
        F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
    )["value"]


def header_text(name: str) -> Column:
    """Decode `header_bytes` as a string, or return null if the header is missing, null or invalid UTF-8."""
    return utf8_text(header_bytes(name))


def text_headers(values: Mapping[str, Column]) -> Column:
    """Build a header array with each value encoded as a UTF-8 string."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in values.items()
        )
    )


def origin_headers() -> Column:
    """Build lineage headers containing the source record's partition and offset."""
    return text_headers(
        {_ORIGIN_PARTITION: F.col("partition_no"), _ORIGIN_OFFSET: F.col("offset_no")}
    )


def origin_position() -> tuple[Column, Column]:
    """Return the source partition and offset written by `origin_headers`."""
    return header_text(_ORIGIN_PARTITION).try_cast("int"), header_text(
        _ORIGIN_OFFSET
    ).try_cast("long")

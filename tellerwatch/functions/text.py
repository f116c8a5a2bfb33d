"""Strict conversions between bytes, text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Decode `data` as UTF-8, or return null if it is invalid."""
    return F.try_validate_utf8(data.cast("string"))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire `text` matches a regular expression."""
    return text.rlike(rf"\A(?s:{pattern})\z")


def byte_length(data: Column) -> Column:
    """Return the length in bytes of binary data or a UTF-8 string, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("long")


def parse_digits(text: Column, integer_type: str) -> Column:
    """Parse a string of ASCII digits as `integer_type`. Return null for any other input or on overflow."""
    return F.when(full_match(text, "[0-9]+"), text.try_cast(integer_type))


def big_endian_int(data: Column) -> Column:
    """Decode four bytes as a signed big-endian integer. Return null for any other length."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("long")
    return F.when(
        F.length(data) == 4, F.shiftright(F.shiftleft(unsigned, 32), 32).cast("int")
    )


def single_line(text: Column) -> Column:
    """Replace each CR and LF in `text` with a space. Null becomes an empty string."""
    return F.translate(F.coalesce(text, F.lit("")), "\r\n", "  ")

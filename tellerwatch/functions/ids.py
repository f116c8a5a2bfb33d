"""Validation and generation of UUID strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.text import full_match

# List the hex digits explicitly: Java's regex engine uses a lookup table for these, but checks ranges sequentially.
UUID_PATTERN = "-".join(
    f"[0123456789abcdef]{{{digits}}}" for digits in (8, 4, 4, 4, 12)
)


def is_uuid(text: Column) -> Column:
    """Check whether `text` is a UUID in lowercase 8-4-4-4-12 hex format."""
    return full_match(text, UUID_PATTERN)


def name_based_uuid(*parts: Column) -> Column:
    """Generate a version 3 UUID, without a namespace, from the concatenated `parts`, which must be non-null.

    Deterministic ids make reruns and task retries idempotent: the same input gets the same id.
    """
    digest = F.md5(F.concat(*(part.cast("string") for part in parts)))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    groups = [
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("3"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    ]
    return F.concat_ws("-", *groups)

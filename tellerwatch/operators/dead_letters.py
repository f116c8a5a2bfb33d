"""Dead-letter queue (DLQ) records: a failed record's original key and payload, plus eight failure headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of
from tellerwatch.functions.headers import header_bytes, header_text, text_headers
from tellerwatch.functions.text import (
    big_endian_int,
    byte_length,
    parse_digits,
    single_line,
)
from tellerwatch.functions.times import (
    timestamp_literal,
    iso_seconds,
    parse_iso_seconds,
)
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    POSITION_COLUMNS,
    TRANSACTION_TOPIC,
)
from tellerwatch.sources import payloads
from tellerwatch.sources.scratch import prepare_lookup

# Maps column names to DLQ header keys.
HEADERS = {
    "original_topic": "dlq.original.topic",
    "original_partition": "dlq.original.partition",
    "original_offset": "dlq.original.offset",
    "error_class": "dlq.error.class",
    "error_message": "dlq.error.message",
    "failed_at": "dlq.failed.at",
    "consumer_group": "dlq.consumer.group",
    "attempts": "dlq.attempts",
}
MAX_MESSAGE_LENGTH = 512

# Set when a dead letter fails again and is rewritten. Holds the earlier dead letter's partition and offset.
REWRITE_HEADER = "dlq.rewrite.of"

# The header consumers use for delivery attempts, and the class name suffix of their deserialization errors.
DELIVERY_ATTEMPT_HEADER = "kafka_deliveryAttempt"
DECODE_ERROR_SUFFIX = "DeserializationException"


def is_dead_letter() -> Column:
    """Return whether a record belongs to a dead-letter topic."""
    return F.col("topic").endswith(DEAD_LETTER_SUFFIX)


def provenance(column: str) -> Column:
    """Read the DLQ header `HEADERS[column]` as a string, aliased to `column`."""
    return header_text(HEADERS[column]).alias(column)


def source_position() -> tuple[Column, Column]:
    """Return a dead letter's source partition and offset. Non-numeric values become null."""
    return (
        provenance("original_partition").try_cast("int").alias("partition_no"),
        provenance("original_offset").try_cast("long").alias("offset_no"),
    )


def build_dead_letters(
    failures: DataFrame, group: str, **overrides: Column
) -> DataFrame:
    """Build dead letters from records with `error_class`, `error_message`, `failed_at` and `attempts` columns.

    `overrides` replaces individual header values and uses the same keys as `HEADERS`.
    """
    header_values = {
        "original_topic": F.col("topic"),
        "original_partition": F.col("partition_no"),
        "original_offset": F.col("offset_no"),
        "error_class": F.col("error_class"),
        "error_message": single_line(F.col("error_message")).substr(
            1, MAX_MESSAGE_LENGTH
        ),
        "failed_at": iso_seconds(F.col("failed_at")),
        "consumer_group": F.lit(group),
        "attempts": F.col("attempts"),
        **overrides,
    }
    headers = text_headers(
        {HEADERS[column]: value for column, value in header_values.items()}
    )
    return failures.select(
        "topic",
        *POSITION_COLUMNS,
        "failed_at",
        "record_key",
        "payload",
        headers.alias("headers"),
    )


def build_malformed_dead_letters(
    rejected: DataFrame, group: str, now: datetime | None = None, **overrides: Column
) -> DataFrame:
    """Build dead letters for records rejected during decoding.

    A null payload deserializes to null and would fail during rule evaluation, so it is classified as a
    PROCESSING failure, as is a record rejected by a validation guard.
    """
    is_null = F.col("payload").isNull()
    was_decoded = is_null | (F.col("status") == payloads.REFUSED)
    reason = F.when(is_null, "the record has no payload").otherwise(
        F.concat_ws(": ", "status", "bad_field")
    )
    failure_columns = {
        "error_class": F.when(was_decoded, "PROCESSING").otherwise("DESERIALIZATION"),
        "error_message": reason,
        "failed_at": timestamp_literal(now),
        "attempts": F.lit(1),
    }
    return build_dead_letters(rejected.withColumns(failure_columns), group, **overrides)


def rebuild_dead_letters(
    rejected: DataFrame, existing: DataFrame, group: str, now: datetime | None = None
) -> DataFrame:
    """Rewrite dead letters that failed decoding again, preserving the original source and incrementing `attempts`.

    A dead letter is skipped if it is itself a rewrite, or if the `existing` records of its topic already
    include a rewrite of it.
    """
    position = F.concat_ws(":", *POSITION_COLUMNS)
    rewrite_of = header_text(REWRITE_HEADER)
    rewritten = existing.select(rewrite_of.alias("place")).dropna()
    pending = (
        rejected.where(rewrite_of.isNull())
        .withColumn("place", position)
        .join(rewritten, "place", "left_anti")
    )
    fallback_topic = F.left("topic", F.length("topic") - len(DEAD_LETTER_SUFFIX))
    dead_letters = build_malformed_dead_letters(
        pending,
        group,
        now,
        original_topic=F.coalesce(
            F.nullif(provenance("original_topic"), "topic"), fallback_topic
        ),
        original_partition=provenance("original_partition"),
        original_offset=provenance("original_offset"),
        attempts=F.coalesce(
            parse_digits(provenance("attempts"), "int").cast("long"), F.lit(1)
        )
        + 1,
    )
    return dead_letters.withColumn(
        "headers", F.concat("headers", text_headers({REWRITE_HEADER: position}))
    )


def extract_root_causes(failures: DataFrame) -> DataFrame:
    """Deduplicate consumer failures and reduce each `causes` chain to the columns `build_dead_letters` needs.

    The root cause is the first deserialization error, or the innermost exception if there is none. A missing
    payload is recovered from a deserialization error where possible; otherwise `payload` stays null.
    """
    decode_errors = F.filter(
        "causes", lambda cause: cause["error_class"].endswith(DECODE_ERROR_SUFFIX)
    )
    root_cause = F.coalesce(
        F.get(decode_errors, 0), F.try_element_at("causes", F.lit(-1))
    )
    return failures.distinct().withColumns(
        {
            "payload": F.coalesce(
                "payload", F.get(F.array_compact(decode_errors["payload"]), 0)
            ),
            "error_class": root_cause["error_class"],
            "error_message": root_cause["message"],
            "attempts": F.coalesce(
                big_endian_int(header_bytes(DELIVERY_ATTEMPT_HEADER)), F.lit(1)
            ),
        }
    )


def content_digest() -> Column:
    """Return a struct with the SHA-256 hashes of a record's key and payload."""
    return F.struct(
        F.sha2("record_key", 256).alias("key"), F.sha2("payload", 256).alias("payload")
    )


def with_dlq_header_columns(dead_letters: DataFrame) -> DataFrame:
    """Add the eight DLQ headers as string columns."""
    return dead_letters.select("*", *map(provenance, HEADERS))


def inspect(records: DataFrame) -> DataFrame:
    """Return transaction and alert dead letters with typed headers and whether each payload now decodes."""
    transactions, alerts = (
        payloads.decode(
            records.where(F.col("topic") == topic + DEAD_LETTER_SUFFIX), fields
        ).select(
            "topic",
            *POSITION_COLUMNS,
            *map(provenance, HEADERS),
            payloads.is_well_formed().alias("well_formed"),
        )
        for topic, fields in (
            (TRANSACTION_TOPIC, payloads.TRANSACTION),
            (ALERT_TOPIC, payloads.ALERT),
        )
    )
    return transactions.unionByName(alerts).withColumns(
        {
            "original_partition": parse_digits(F.col("original_partition"), "int"),
            "original_offset": parse_digits(F.col("original_offset"), "long"),
            "failed_at": parse_iso_seconds(F.col("failed_at")),
            "attempts": parse_digits(F.col("attempts"), "int"),
        }
    )


def triage(records: DataFrame) -> DataFrame:
    """Count dead letters by source topic and error class. Supports batch and streaming DataFrames."""
    return (
        records.where(is_dead_letter())
        .groupBy("topic", provenance("original_topic"), provenance("error_class"))
        .agg(
            F.count("*").alias("dead_letters"),
            F.sum(byte_length(F.col("payload"))).alias("payload_bytes"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )


def audit_sources(records: DataFrame) -> DataFrame:
    """Check that each dead letter references an existing record and matches its key and payload.

    A semi join first fetches each referenced record once. As long as there are few dead letters, the archive
    is not shuffled. Keys and payloads are compared by digest, so no payload is shuffled or broadcast.
    """
    join_keys = ["source_topic", "source_partition", "source_offset"]
    digest = content_digest()
    dead_letters = records.where(is_dead_letter()).select(
        "topic",
        *POSITION_COLUMNS,
        digest.alias("content"),
        provenance("original_topic").alias("source_topic"),
        parse_digits(provenance("original_partition"), "long").alias(
            "source_partition"
        ),
        parse_digits(provenance("original_offset"), "long").alias("source_offset"),
    )
    has_source = all_of(F.col(name).isNotNull() for name in join_keys)
    source_refs = prepare_lookup(
        dead_letters.where(has_source)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("same_source"))
    )
    archive = records.select(
        "topic",
        F.col("partition_no").cast("long"),
        "offset_no",
        "record_key",
        "payload",
    )
    source_records = archive.toDF(*join_keys, "record_key", "payload").join(
        source_refs, join_keys, "left_semi"
    )
    source_digests = source_records.select(*join_keys, digest.alias("original"))
    verdict = (
        F.when(F.col("same_source").isNull(), "NO_PROVENANCE")
        .when(F.col("original").isNull(), "SOURCE_MISSING")
        .when(F.col("original") != F.col("content"), "ALTERED")
        .otherwise("INTACT")
    )
    return (
        dead_letters.where(has_source)
        .join(source_refs, join_keys)
        .join(prepare_lookup(source_digests), join_keys, "left")
        .unionByName(dead_letters.where(~has_source), allowMissingColumns=True)
        .select("topic", *POSITION_COLUMNS, verdict.alias("verdict"), "same_source")
    )

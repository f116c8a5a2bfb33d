"""Adapters between Spark's Kafka connector and the record schema that all jobs use.

The connector (`spark-sql-kafka-0-10`) and the Avro functions (`spark-avro`) are not bundled with PySpark, and
must be added to the session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro

from tellerwatch.functions.expressions import any_of
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.sources import payloads

# A schema registry's serializer puts a magic byte and a four-byte schema id before each Avro value.
_REGISTRY_PREFIX_BYTES = 5


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    streaming: bool,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic's committed records from the earliest offset. A stream resumes from its checkpoint."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        **(options or {}),
    }
    reader = spark.readStream if streaming else spark.read
    return from_kafka(reader.format("kafka").options(**reader_options).load())


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("record_ts"),
        "headers",
    )


def avro_payload(writer_schema: str) -> Column:
    """Parse an Avro `payload` in schema registry wire format into a struct, with all fields null on failure."""
    value = F.substr("payload", F.lit(_REGISTRY_PREFIX_BYTES + 1))
    return from_avro(value, writer_schema, {"mode": "PERMISSIVE"})


def transcode(
    records: DataFrame, fields: Sequence[payloads.Field], parsed_payload: Column
) -> DataFrame:
    """Re-encode payloads from another format as the JSON that the jobs read, using the `parsed_payload` struct.

    Unparseable payloads keep their original bytes, so they reach the dead-letter topic unchanged.
    """
    is_readable = any_of(F.col(field.column).isNotNull() for field in fields)
    return (
        records.withColumns(
            {field.column: parsed_payload[field.name] for field in fields}
        )
        .withColumn(
            "payload",
            F.when(is_readable, payloads.encode(fields)).otherwise(F.col("payload")),
        )
        .select(*records.columns)
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, preserving per-key order.

    Kafka partitions records by key and stores them in send order, so a single task sends each key's records in
    arrival order. Records with null keys are spread across tasks. A key cannot be split across tasks without losing
    its order, so use this on micro-batches.
    """
    partition_key = F.coalesce("record_key", F.concat_ws(":", *POSITION_COLUMNS))
    sorted_df = records.repartition("topic", partition_key).sortWithinPartitions(
        *POSITION_COLUMNS
    )
    return sorted_df.select(
        "topic",
        F.col("record_key").alias("key"),
        F.col("payload").alias("value"),
        "headers",
    )

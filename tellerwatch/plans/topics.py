"""Queries on raw topics: publishing, decoding, reading from committed offsets, sizes and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.headers import origin_position
from tellerwatch.functions.json_text import to_sorted_json
from tellerwatch.jobs import housekeeping, transactions
from tellerwatch.jobs.migration import migrate_topic
from tellerwatch.jobs.replay import read_new_records
from tellerwatch.jobs.store import Store
from tellerwatch.names import (
    DETECTOR,
    POSITION_COLUMNS,
    RETRY_SUFFIX,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators import consumption, retention, topic_reports
from tellerwatch.operators.retention import STANDARD_POLICY
from tellerwatch.plans.context import AS_OF, read_topics, create_work_dir
from tellerwatch.sources import payloads, schemas
from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.tables import Table
from tellerwatch.sources.topics import TopicStore

NEXT_TOPIC = "bank.transactions.v2"

_TRANSACTION_FIELDS = (
    "amount",
    "currency",
    "txn_type",
    "channel",
    "merchant_id",
    "event_time",
)


def transaction_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all transactions to a new topic, keyed by account, and return the decoded records."""
    topic_store = TopicStore(spark, f"{create_work_dir(spark)}/topics")
    transactions.publish_transactions(
        read_table(spark, data_dir, "bank_txns"), topic_store
    )
    source_partition, source_offset = origin_position()
    return payloads.decode_trusted(
        topic_store.read(TRANSACTION_TOPIC), payloads.TRANSACTION
    ).select(
        source_partition.alias("source_partition"),
        source_offset.alias("source_offset"),
        *POSITION_COLUMNS,
        "record_key",
        "txn_id",
        *_TRANSACTION_FIELDS,
        F.array_size(F.map_keys("metadata")).alias("metadata_entries"),
    )


def transaction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the transaction topic into a typed table, quarantining invalid records with their raw payloads."""
    decoded, _ = transactions.decode_transactions(
        read_topics(spark, data_dir, TRANSACTION_TOPIC), create_work_dir(spark)
    )
    metadata = to_sorted_json(F.col("metadata")).alias("metadata_json")
    return decoded.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        "txn_id",
        "account_id",
        *_TRANSACTION_FIELDS,
        metadata,
    )


def schema_version_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform mixed-version transactions to the latest schema and report each record's status."""
    records = read_topics(
        spark, data_dir, TRANSACTION_TOPIC, TRANSACTION_TOPIC + RETRY_SUFFIX
    )
    decoded, rejected = transactions.decode_transactions(
        records, create_work_dir(spark)
    )
    return decoded.unionByName(rejected, allowMissingColumns=True).select(
        "topic",
        *POSITION_COLUMNS,
        "status",
        "bad_field",
        "txn_id",
        "amount",
        "currency",
        "geo_region",
    )


def topic_resume_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each consumer group's topics from its committed offsets, then commit the new offsets."""
    work_dir = create_work_dir(spark)
    commits = Table(
        spark,
        f"{work_dir}/commits",
        schemas.OFFSET_COMMIT,
        base=_read_offset_commits(spark, data_dir),
    )
    return read_new_records(
        _read_topic_records(spark, data_dir), commits, f"{work_dir}/inbox", AS_OF
    ).select(
        "consumer_group",
        "topic",
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        F.length("payload").alias("payload_bytes"),
        F.zeroifnull(F.array_size("headers")).alias("header_count"),
    )


def topic_version_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the transaction topic and the detector's offsets to a new topic version with twice the partitions."""
    records = read_topics(spark, data_dir, TRANSACTION_TOPIC)
    store = Store(
        spark,
        create_work_dir(spark),
        records,
        _read_offset_commits(spark, data_dir).where(F.col("topic") != NEXT_TOPIC),
    )
    num_partitions = max(2 * records.select("partition_no").distinct().count(), 1)
    migrated = migrate_topic(
        store.topics,
        store.commits,
        TRANSACTION_TOPIC,
        NEXT_TOPIC,
        num_partitions,
        DETECTOR,
        AS_OF,
    )
    return migrated.withColumn("payload_hex", F.hex("payload")).drop(
        "payload", "headers"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition, including dead-letter records not yet replayed."""
    return consumption.lag(
        _read_topic_records(spark, data_dir), _read_offset_commits(spark, data_dir)
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time and size of consumer group offset rewinds, which explain bursts of redeliveries."""
    return consumption.find_offset_rewinds(_read_offset_commits(spark, data_dir))


def split_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose transactions span multiple keys or partitions, where the velocity rule can miss a burst."""
    return topic_reports.find_mispartitioned_accounts(
        read_table(spark, data_dir, "bank_txns")
    )


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total produced and currently retained record counts per topic."""
    return topic_reports.totals(_read_topic_records(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key skew across each topic's partitions and the hottest key in each."""
    return topic_reports.key_skew(_read_topic_records(spark, data_dir))


def topic_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage growth per topic: bytes written per day and bytes retained under its retention policy."""
    return retention.daily_growth(_read_topic_records(spark, data_dir), STANDARD_POLICY)


def retention_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer group's unread records that retention would delete now and within a day."""
    return retention.find_records_at_risk(
        _read_topic_records(spark, data_dir),
        _read_offset_commits(spark, data_dir),
        STANDARD_POLICY,
        AS_OF,
    )


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records within their topic's retention period and summarize expired and retained records."""
    archive = _read_topic_records(spark, data_dir)
    record_table = Table(
        spark,
        f"{create_work_dir(spark)}/records",
        schemas.RECORD,
        archive,
        day_of="record_ts",
    )
    return housekeeping.expire_records(record_table, STANDARD_POLICY, AS_OF)


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")

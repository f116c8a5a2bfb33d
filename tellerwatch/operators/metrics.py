"""Platform metric selectors and two metrics derived from them: disk usage and dead-letter queue depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.names import NOTIFIER, SERVICES
from tellerwatch.operators.series import Selector, readings

# Brokers and topics. Metric names match those published by the exporters.
UP = Selector("up")
BROKERS = Selector("kafka_brokers")
ACTIVE_CONTROLLERS = Selector("kafka_server_kafkacontroller_activecontrollercount")
OFFLINE_PARTITIONS = Selector("kafka_server_kafkacontroller_offlinepartitionscount")
IN_SYNC_REPLICAS = Selector("kafka_topic_partition_in_sync_replica")
UNDER_REPLICATED = Selector("kafka_topic_partition_under_replicated_partition")
CURRENT_OFFSET = Selector("kafka_topic_partition_current_offset")
OLDEST_OFFSET = Selector("kafka_topic_partition_oldest_offset")
BROKER_LOG_SIZE = Selector("broker_log_size_bytes")

# Consumers.
GROUP_LAG = Selector("kafka_consumergroup_lag")
GROUP_MEMBERS = Selector("kafka_consumergroup_members")
CLIENT_LAG = Selector("kafka_consumer_fetch_manager_records_lag")
CLIENT_LAG_MAX = Selector("kafka_consumer_fetch_manager_records_lag_max")

# Services.
HEAP = Selector("jvm_memory_used_bytes").having("area", "heap")
SERVICE_CPU = Selector("process_cpu_usage").having("job", *SERVICES)
SERVICE_REQUESTS = Selector("http_server_requests_seconds_count").having(
    "job", *SERVICES
)
SERVICE_REQUEST_BUCKETS = Selector("http_server_requests_seconds_bucket").having(
    "job", *SERVICES
)
TRANSACTIONS_SENT = Selector("transactions_sent_total")
TRANSACTIONS_FAILED = Selector("transactions_failed_total")
NOTIFIER_HEAP = HEAP.having("job", NOTIFIER)
NOTIFIER_LAG = GROUP_LAG.having("consumergroup", NOTIFIER)

# Hosts.
CERTIFICATE_SECONDS_LEFT = Selector("cert_expiry_seconds")
VIRTUAL_FILE_SYSTEMS = ("tmpfs", "overlay", "shm", "squashfs")
ROOT_AVAILABLE, ROOT_SIZE = (
    Selector(metric)
    .having("mountpoint", "/")
    .excluding("fstype", *VIRTUAL_FILE_SYSTEMS)
    for metric in ("node_filesystem_avail_bytes", "node_filesystem_size_bytes")
)
DISK_ALERT_THRESHOLD = 0.70

DISK_INPUTS = (ROOT_AVAILABLE, ROOT_SIZE)
BACKLOG_INPUTS = tuple(
    offset.matching("topic", r".+\.dlq") for offset in (CURRENT_OFFSET, OLDEST_OFFSET)
)


def value_of(selector: Selector) -> Column:
    """Return `value` for the selector's metric, otherwise null. Aggregate it to pivot metrics without a join."""
    return F.when(selector.has_metric(), F.col("value"))


def disk_usage(samples_df: DataFrame) -> DataFrame:
    """Return the used fraction of each root file system per step as `value`; null if the reported size is 0."""
    pivoted_df = (
        readings(samples_df, DISK_INPUTS)
        .groupBy("site", "series", "step")
        .agg(
            F.max(value_of(ROOT_AVAILABLE)).alias("available"),
            F.max(value_of(ROOT_SIZE)).alias("size"),
        )
        .dropna(subset=["available", "size"])
    )
    return pivoted_df.select(
        "site", "series", "step", (1 - F.try_divide("available", "size")).alias("value")
    )


def dead_letter_depth(samples_df: DataFrame) -> DataFrame:
    """Return the retained record count per dead-letter topic and step as `value`. Replays do not reduce it."""
    partition_depths_df = (
        readings(samples_df, BACKLOG_INPUTS, "topic", "partition")
        .groupBy("site", "topic", "partition", "step")
        .agg(
            (F.max(value_of(CURRENT_OFFSET)) - F.max(value_of(OLDEST_OFFSET))).alias(
                "depth"
            )
        )
        .where(F.col("depth").isNotNull())
    )
    return (
        partition_depths_df.groupBy("site", "topic", "step")
        .agg(F.sum("depth").alias("value"), F.count("*").alias("partition_count"))
        .withColumn("series", F.concat(F.lit("topic="), "topic"))
    )

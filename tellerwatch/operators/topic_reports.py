"""Reports on topic sizes and partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals(records: DataFrame) -> DataFrame:
    """Return each topic's partition count, total messages written (sum of end offsets) and retained record count."""
    partition_stats = records.groupBy("topic", "partition_no").agg(
        (F.max("offset_no") + 1).alias("end_offset"), F.count("*").alias("records")
    )
    return partition_stats.groupBy("topic").agg(
        F.count("*").alias("partition_count"),
        F.sum("end_offset").alias("total_messages"),
        F.sum("records").alias("records"),
    )


def key_skew(records: DataFrame) -> DataFrame:
    """Return each partition's share of its topic's records, key counts and most frequent key."""
    key, count = F.col("record_key"), F.col("count")
    top_key = F.min(F.when(key.isNotNull(), F.struct((-count).alias("negated"), key)))
    partition_stats = (
        records.groupBy("topic", "partition_no", key)
        .count()
        .groupBy("topic", "partition_no")
        .agg(
            F.sum(count).alias("records"),
            F.sum(F.when(key.isNull(), count).otherwise(0)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            top_key["record_key"].alias("top_key"),
            F.coalesce(-top_key["negated"], F.lit(0)).alias("top_key_records"),
        )
    )
    topic_share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return partition_stats.select(
        "topic",
        "partition_no",
        "records",
        topic_share.alias("topic_share"),
        "null_keys",
        "distinct_keys",
        "top_key",
        "top_key_records",
    )


def find_mispartitioned_accounts(transactions: DataFrame) -> DataFrame:
    """Find accounts whose records are not all keyed by account ID, or span multiple partitions.

    The velocity rule counts per key and relies on partition order, so it can miss these accounts' bursts.
    """
    key = F.col("record_key")
    return (
        transactions.groupBy("account_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(key.isNull()).alias("keyless_records"),
            F.count_if(key != F.col("account_id")).alias("miskeyed_records"),
            F.count_distinct("partition_no").alias("partition_count"),
        )
        .where(
            (F.col("keyless_records") + F.col("miskeyed_records") > 0)
            | (F.col("partition_count") > 1)
        )
    )

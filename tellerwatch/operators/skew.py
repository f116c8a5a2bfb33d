"""Data skew detection and salted joins for hot keys."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_LIMIT_CONFIG_KEY = "spark.tellerwatch.maxGroupRows"
MAX_GROUP_LIMIT = 4_000_000
# A Python worker holds an entire group in memory, whereas Spark can spill to disk.
MAX_PYTHON_GROUP_LIMIT = 125_000

_NUM_BUCKETS = 4096
_MIN_GROUP_LIMIT = 50_000


@dataclass(frozen=True)
class SkewSplit:
    """A `condition` matching all hot keys (plus a few false positives) and the number of `parts` to split them into."""

    condition: Column
    parts: int


def get_group_limit(
    spark: SparkSession, total_rows: int = 0, max_limit: int = MAX_GROUP_LIMIT
) -> int:
    """Return the maximum number of rows from one group that a task should process.

    Unless configured, this is half the average shuffle partition size, clamped between a fixed minimum and `max_limit`.
    """
    if configured_limit := spark.conf.get(GROUP_LIMIT_CONFIG_KEY, None):
        return int(configured_limit)
    half_partition_rows = total_rows // (
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max(half_partition_rows, _MIN_GROUP_LIMIT), max_limit)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance a file scan with too few partitions to utilize the cluster. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if 2 * df.rdd.getNumPartitions() < parallelism else df


def count_rows_per_bucket(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Collect the row count for each value of `bucket`, which must be a low-cardinality expression."""
    return dict(df.groupBy(bucket.alias("bucket")).count().collect())


def hash_bucket(keys: Sequence[str]) -> Column:
    """Hash `keys` deterministically into one of a few thousand buckets."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_NUM_BUCKETS))


def find_skewed_buckets(bucket_sizes: Mapping[int, int], limit: int) -> dict[int, int]:
    """Return the entries of `bucket_sizes` that exceed the median size by more than `limit`."""
    median_size = statistics.median(
        [*bucket_sizes.values(), *[0] * (_NUM_BUCKETS - len(bucket_sizes))]
    )
    return {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size - median_size > limit
    }


def detect_skew(
    df: DataFrame, keys: Sequence[str], max_limit: int = MAX_GROUP_LIMIT
) -> SkewSplit | None:
    """Detect keys whose row count exceeds `get_group_limit`, which is capped at `max_limit` by default.

    Eagerly runs one job over the key columns. It counts rows per hash bucket rather than per key, so the shuffle
    and the result stay small regardless of key cardinality. A hot key shows up as an oversized bucket.
    """
    bucket = hash_bucket(keys)
    bucket_sizes = count_rows_per_bucket(df, bucket)
    limit = get_group_limit(df.sparkSession, sum(bucket_sizes.values()), max_limit)
    skewed = find_skewed_buckets(bucket_sizes, limit)
    return (
        SkewSplit(bucket.isin(*skewed), math.ceil(2 * sum(skewed.values()) / limit))
        if skewed
        else None
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys. `lookup` can be any size but must have one row per key.

    The salt combines `salt_columns` with the input partition ID, since rows may be exact duplicates. Only the
    lookup rows for hot keys are replicated per salt value. Adaptive query execution alone measures compressed
    bytes, so it can miss a hot key whose rows compress well.
    """
    skew = detect_skew(df, keys)
    if skew is None:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(skew.condition, min(skew.parts, _NUM_BUCKETS)).otherwise(1)
    salted = df.withColumn(
        "_salt",
        F.pmod(F.hash(*salt_columns).cast("long") + F.spark_partition_id(), num_salts),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")

"""Join computed results to a corpus while shuffling as little of the corpus as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.skew import salted_join
from tellerwatch.session import session_settings
from tellerwatch.sources.scratch import fits_broadcast, materialize, measure_size

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed keys below the salting threshold, even when an aggregation would reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20
_FILTER_SATURATION_KEYS = 64 * _MAX_FILTER_WORDS


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, clean up its upstream shuffle files, and return the stored DataFrame."""
    with session_settings(df.sparkSession, _STAGING_CONF):
        return materialize(df)


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a `lookup_df` that grows with the corpus, has unique keys, and matches a subset of `df`.

    `lookup_df` is staged first. Only rows that may have a match are shuffled, and their hot keys are salted. `df` is
    scanned several times.
    """
    staged_df = stage(lookup_df)
    return _join_candidates(df, staged_df, staged_df.count(), keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_sparse`, but measure `lookup_df` first and use a broadcast join if it is small enough."""
    staged_df = stage(lookup_df)
    row_count, size = measure_size(staged_df)
    if fits_broadcast(df.sparkSession, row_count, size):
        return df.join(F.broadcast(staged_df), list(keys), how)
    return _join_candidates(df, staged_df, row_count, keys, how)


def mark_candidates(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a `candidate` flag for rows that may match one of the `key_count` rows of `keys_df`, with no false negatives.

    A blocked Bloom filter of at most 2^20 words is broadcast, so `df` is not shuffled. The false positive rate is about
    1% and rises beyond four million keys. From 67 million keys it would be at least 6/7, so the filter is skipped and
    every row is flagged, which saves a left join the extra scan for non-candidates.
    """
    if key_count >= _FILTER_SATURATION_KEYS:
        return df.withColumn("candidate", F.lit(True))
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(
        key_hash, F.lit(min(key_count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS))
    )
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    return probed_df.select(
        *df.columns,
        F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("candidate"),
    )


def _join_candidates(
    df: DataFrame, staged_df: DataFrame, key_count: int, keys: Sequence[str], how: str
) -> DataFrame:
    flagged_df = mark_candidates(df, staged_df.select(*keys), key_count)
    joined_df = salted_join(
        flagged_df.where("candidate").drop("candidate"),
        staged_df.hint("merge"),
        keys,
        keys,
        how,
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        flagged_df.where(~F.col("candidate")).drop("candidate"),
        allowMissingColumns=True,
    )

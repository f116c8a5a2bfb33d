"""Sliding-window transaction counts per key.

The live rule processes a key's records in arrival order. Each record permanently evicts from the state
any timestamps more than one window older than its own, then adds its own; its count is the resulting state
size. A late record therefore counts timestamps later than its own, but not those already evicted.

Although the rule is sequential, a timestamp's eviction depends only on the first subsequent record that is
more than one window ahead of it. A hot key can therefore be split into slices, with each timestamp that
outlives its slice routed directly to the slice that evicts it. Intermediate slices need only a pass-through count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.functions.times import MICROS_PER_SECOND
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators import velocity_kernel
from tellerwatch.operators.ordered import (
    SLICE_COLUMN,
    UNSPLIT,
    OrderedGroups,
    ordered_groups,
)
from tellerwatch.operators.picks import top_per_key
from tellerwatch.operators.skew import MAX_PYTHON_GROUP_LIMIT
from tellerwatch.operators.velocity_kernel import (
    AFTER_ALL_TIMES,
    BEFORE_ALL_TIMES,
    count_in_batches,
    find_first_above,
)
from tellerwatch.sources.scratch import materialize

# Serialize the kernel with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(velocity_kernel)

_AFTER_LAST_SLICE = 2**31 - 1


def count_by_event_time(records: DataFrame, window_seconds: int) -> DataFrame:
    """Add `window_count` to each keyed record as if records had arrived in event-time order.

    A record exactly one window old still counts, and timestamp ties are broken by position. The count is a
    running sum in which each record contributes +1 at its timestamp and -1 just after its window ends.
    """
    keyed = records.where(F.col("record_key").isNotNull())
    ts_micros = F.unix_micros("record_ts")
    increment = F.struct(ts_micros.alias("_at"), F.lit(1).alias("_change"))
    decrement = F.struct(
        (ts_micros + window_seconds * MICROS_PER_SECOND + 1).alias("_at"),
        F.lit(-1).alias("_change"),
    )
    events = keyed.select("*", F.inline(F.array(increment, decrement)))
    groups = ordered_groups(
        events, ["record_key"], ["_at", "_change", *POSITION_COLUMNS]
    )
    return (
        groups.running_sum(window_count=F.col("_change"))
        .where(F.col("_change") > 0)
        .drop("_at", "_change")
    )


def count_by_arrival_order(
    records: DataFrame,
    window_seconds: int | Column,
    keys: Sequence[str] = ("record_key",),
) -> DataFrame:
    """Add `window_count` to each keyed record in arrival order, matching the live rule."""
    return (
        replay(records, window_seconds, keys)
        .where(F.col("window_count").isNotNull())
        .drop("remembered")
    )


def with_arrival_counts(records: DataFrame, window_seconds: int) -> DataFrame:
    """Like `count_by_arrival_order`, but keep records with a null key and give them a count of 0."""
    keyless = records.where(F.col("record_key").isNull()).withColumn(
        "window_count", F.lit(0)
    )
    return count_by_arrival_order(records, window_seconds).unionByName(keyless)


def replay(
    records: DataFrame,
    window_seconds: int | Column,
    keys: Sequence[str] = ("record_key",),
) -> DataFrame:
    """Replay the live rule over `records`, skipping those with a null key.

    A single pass returns both counts and final state. Rows with a `window_count` are the input records. Rows
    flagged `remembered` hold the key, timestamp and position of entries still in state after each key's last record.
    """
    ts_millis = F.unix_millis("record_ts")
    with_expiry = records.dropna(subset=list(keys)).withColumns(
        {
            "_at": ts_millis,
            "_until": ts_millis + F.lit(window_seconds).cast("long") * 1000,
            "_weight": F.lit(1).cast("long"),
        }
    )
    groups = ordered_groups(with_expiry, keys, POSITION_COLUMNS, MAX_PYTHON_GROUP_LIMIT)
    if groups.split is None:
        replayed = _count_in_slices(groups.rows, keys).withColumnRenamed(
            "survives", "remembered"
        )
    else:
        replayed = _replay_slices(groups)
    return replayed.select(*records.columns, "window_count", "remembered")


def build_final_state(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return each key's final timestamp history in arrival order, with its peak size and record count.

    Only retained timestamps are collected, so the aggregation buffers no more than the result contains.
    """
    replayed = replay(
        records.select("record_key", "record_ts", *POSITION_COLUMNS), window_seconds
    )
    entry = F.when(
        F.col("remembered"),
        F.struct(*POSITION_COLUMNS, F.unix_millis("record_ts").alias("ms")),
    )
    return replayed.groupBy("record_key").agg(
        F.sort_array(F.collect_list(entry))["ms"].alias("history_ms"),
        F.count_if("remembered").alias("history_size"),
        F.max("window_count").alias("peak_size"),
        F.count("window_count").alias("records"),
    )


def get_latest_timestamps(
    records: DataFrame, window_seconds: int, limit: int
) -> DataFrame:
    """Return each key's latest `limit` retained timestamps as `latest_ms`, in ascending order.

    This is all the history that a detector needs.
    """
    retained = replay(
        records.select("record_key", "record_ts", *POSITION_COLUMNS), window_seconds
    ).where("remembered")
    latest = top_per_key(
        retained, ["record_key"], [F.desc("record_ts")], limit, "place"
    )
    return latest.groupBy("record_key").agg(
        F.sort_array(F.collect_list(F.unix_millis("record_ts"))).alias("latest_ms")
    )


def _count_in_slices(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_keys = [*keys, SLICE_COLUMN]
    schema = (
        StructType(list(rows.schema))
        .add("window_count", "long")
        .add("survives", "boolean")
    )
    sorted_rows = rows.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *POSITION_COLUMNS
    )
    return sorted_rows.mapInArrow(partial(count_in_batches, keys=group_keys), schema)


def _replay_slices(groups: OrderedGroups) -> DataFrame:
    """Find the entries retained at the end of each slice, then recount with state carried over from earlier slices.

    Carried-over entries have a null position, so they sort before the slice's records. They never trigger evictions.
    """
    keys = list(groups.keys)
    times = groups.split.select(
        *keys, SLICE_COLUMN, *POSITION_COLUMNS, "record_ts", "_at", "_until", "_weight"
    )
    continued_slices = _find_continued_slices(times, keys)
    retained = (
        _count_in_slices(times, keys)
        .where("survives")
        .select(*keys, SLICE_COLUMN, *POSITION_COLUMNS, "record_ts", "_until")
    )
    routed = materialize(
        _assign_eviction_slices(retained, continued_slices, keys, groups.slice_count)
    )

    is_evicted = F.col("_target") != _AFTER_LAST_SLICE
    evictions = (
        routed.where(is_evicted)
        .groupBy(*keys, F.col("_target").alias(SLICE_COLUMN), "_until")
        .agg(F.count("*").alias("_weight"))
    )
    initial_state = evictions.unionByName(
        _aggregate_pass_through_counts(routed, continued_slices, keys)
    ).withColumn("_at", F.lit(BEFORE_ALL_TIMES))
    counted = _count_in_slices(
        groups.rows.unionByName(initial_state, allowMissingColumns=True), keys
    )
    records = counted.where(F.col("_at") != BEFORE_ALL_TIMES)
    return records.withColumn(
        "remembered", F.col("survives") & (F.col(SLICE_COLUMN) == UNSPLIT)
    ).unionByName(
        routed.where(~is_evicted).withColumn("remembered", F.lit(True)),
        allowMissingColumns=True,
    )


def _aggregate_pass_through_counts(
    routed: DataFrame, continued_slices: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per slice whose `_weight` counts the carried-over entries retained throughout that slice."""
    increment = F.struct(
        (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN), F.lit(1).alias("_change")
    )
    decrement = F.struct(
        F.col("_target").alias(SLICE_COLUMN), F.lit(-1).alias("_change")
    )
    return (
        routed.select(*keys, F.inline(F.array(increment, decrement)))
        .unionByName(continued_slices, allowMissingColumns=True)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum("_change").alias("_change"), F.max("_peak").alias("_peak"))
        .withColumn(
            "_weight",
            F.sum("_change").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN)),
        )
        .where(F.col("_peak").isNotNull() & (F.col("_weight") > 0))
        .select(*keys, SLICE_COLUMN, "_weight", F.lit(AFTER_ALL_TIMES).alias("_until"))
    )


def _find_continued_slices(times: DataFrame, keys: list[str]) -> DataFrame:
    """Return each slice that continues a key from the previous one, with that key and its maximum timestamp there."""
    max_timestamps = times.groupBy(*keys, SLICE_COLUMN).agg(F.max("_at").alias("_peak"))
    is_continuation = F.col(SLICE_COLUMN) > F.min(SLICE_COLUMN).over(
        Window.partitionBy(*keys)
    )
    return materialize(
        max_timestamps.withColumn("_is_later", is_continuation)
        .where("_is_later")
        .drop("_is_later")
    )


def _assign_eviction_slices(
    retained: DataFrame, continued_slices: DataFrame, keys: list[str], slice_count: int
) -> DataFrame:
    """Add the `_target` slice that evicts each retained entry. `continued_slices` has at most one row per slice."""
    max_timestamps = np.full(slice_count, BEFORE_ALL_TIMES, dtype=np.int64)
    for slice_id, max_timestamp in continued_slices.select(
        SLICE_COLUMN, "_peak"
    ).collect():
        max_timestamps[slice_id] = max_timestamp

    @F.pandas_udf("int")
    def find_eviction_slice(slice_ids: pd.Series, expires_at: pd.Series) -> pd.Series:
        return pd.Series(
            find_first_above(
                max_timestamps, slice_ids.to_numpy() + 1, expires_at.to_numpy()
            ),
            dtype="int32",
        )

    last_slices = F.broadcast(
        continued_slices.groupBy(*keys).agg(F.max(SLICE_COLUMN).alias("_last"))
    )
    candidates = retained.join(last_slices, keys, "left").withColumn(
        "_target", find_eviction_slice(SLICE_COLUMN, "_until")
    )
    eviction_slice = F.when(
        F.col("_target") <= F.col("_last"), F.col("_target")
    ).otherwise(_AFTER_LAST_SLICE)
    return candidates.withColumn("_target", eviction_slice).drop("_last")

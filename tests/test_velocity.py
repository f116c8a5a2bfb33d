"""Test velocity counts against hand-computed cases and a per-record reference implementation."""

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerwatch.operators import velocity
from tellerwatch.operators.velocity_kernel import count_in_batches, find_first_above
from tellerwatch.session import session_settings
from tellerwatch.sources import schemas
from tests.builders import at, transaction, uid
from tests.support import make_dataframe, rows_of

# Each case holds event times (seconds) in arrival order and the expected window count for each record.
IN_ORDER_CASES = {
    "burst": ([0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6], [1, 2, 3, 4, 5, 6, 7]),
    "far apart": ([0, 61, 122], [1, 1, 1]),
    "exactly one window old": ([0, 60, 120.001], [1, 2, 1]),
    "ties": ([0] * 7, [1, 2, 3, 4, 5, 6, 7]),
    "steady": ([0, 15, 30, 45, 60, 75, 90], [1, 2, 3, 4, 5, 5, 5]),
    "falls back": ([0, 1, 30, 31, 32, 33, 62], [1, 2, 3, 4, 5, 6, 5]),
}
LATE_ARRIVAL_CASES = {
    "late record sees later times": ([100, 101, 102, 103, 0], [1, 2, 3, 4, 5]),
    "late record misses forgotten times": ([0, 1, 2, 3, 100, 4], [1, 2, 3, 4, 1, 2]),
}


def get_unexpired_timestamps(timestamps, window):
    """Return the timestamps that no later arrival exceeds by more than `window`."""
    return [ts for i, ts in enumerate(timestamps) if max(timestamps[i:]) <= ts + window]


def compute_expected_counts(timestamps, window):
    return [
        len(get_unexpired_timestamps(timestamps[: i + 1], window))
        for i in range(len(timestamps))
    ]


def create_records_df(spark, seconds_by_key):
    """Build records with interleaved keys, placing the second half in another partition with lower offsets."""
    arrivals = sorted(
        (i, key, s)
        for key, seconds in seconds_by_key.items()
        for i, s in enumerate(seconds)
    )
    half = len(arrivals) // 2
    rows = [
        transaction(
            n,
            s,
            record_key=key,
            partition_no=int(n >= half),
            offset_no=7 * n + (2**33 if n < half else 0),
        )
        for n, (_, key, s) in enumerate(arrivals)
    ]
    random.Random(1).shuffle(rows)
    return make_dataframe(spark, schemas.TRANSACTION_RECORD, rows)


def collect_counts_by_key(counts_df):
    result = defaultdict(list)
    for _, _, key, count in rows_of(
        counts_df, "partition_no", "offset_no", "record_key", "window_count"
    ):
        result[key].append(count)
    return result


@pytest.fixture(scope="module")
def disorderly():
    rng = random.Random(5)
    jitter_seconds = [0] * 12 + [-500, -70, 70, 5000]
    return {
        "jittery": [4 * n + rng.choice(jitter_seconds) for n in range(90)],
        "random": [rng.randrange(100) for _ in range(40)],
        "backwards": list(range(900, 0, -30)),
        "one instant, then a sweep": [0] * 20 + [61],
        "one from the future": [10**6, *range(0, 400, 20)],
        **{uid(n): [rng.randrange(200) for _ in range(n % 5 + 1)] for n in range(20)},
    }


def test_counts_by_arrival_order(spark, any_group_limit):
    cases = {**IN_ORDER_CASES, **LATE_ARRIVAL_CASES}
    counts_df = velocity.count_by_arrival_order(
        create_records_df(spark, {key: case[0] for key, case in cases.items()}), 60
    )
    assert collect_counts_by_key(counts_df) == {
        key: case[1] for key, case in cases.items()
    }


def test_count_by_event_time_reorders_late_records(spark, any_group_limit):
    cases = {**IN_ORDER_CASES, "late": ([100, 101, 0, 60, 59], [3, 4, 1, 3, 2])}
    counts_df = velocity.count_by_event_time(
        create_records_df(spark, {key: case[0] for key, case in cases.items()}), 60
    )
    assert collect_counts_by_key(counts_df) == {
        key: case[1] for key, case in cases.items()
    }


def test_counts_match_reference_for_out_of_order_records(
    spark, any_group_limit, disorderly
):
    counts_df = velocity.count_by_arrival_order(
        create_records_df(spark, disorderly), 60
    )
    assert collect_counts_by_key(counts_df) == {
        key: compute_expected_counts(seconds, 60) for key, seconds in disorderly.items()
    }


def test_final_state_matches_reference(spark, any_group_limit, disorderly):
    expected = []
    for key, seconds in sorted(disorderly.items()):
        history = [
            int(at(second).timestamp()) * 1000
            for second in get_unexpired_timestamps(seconds, 60)
        ]
        expected.append(
            (
                key,
                history,
                len(history),
                max(compute_expected_counts(seconds, 60)),
                len(seconds),
            )
        )
    assert (
        rows_of(velocity.build_final_state(create_records_df(spark, disorderly), 60))
        == expected
    )


def test_null_key_records_are_not_counted(spark):
    records_df = create_records_df(spark, {"a": [0, 1], "b": [0, 1]}).withColumn(
        "record_key", F.nullif("record_key", F.lit("b"))
    )
    assert collect_counts_by_key(velocity.count_by_arrival_order(records_df, 60)) == {
        "a": [1, 2]
    }
    assert collect_counts_by_key(velocity.with_arrival_counts(records_df, 60)) == {
        "a": [1, 2],
        None: [0, 0],
    }


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=40), st.integers(-10, 10))
def test_find_first_above_matches_linear_scan(values, threshold):
    starts = np.arange(len(values) + 1)
    actual = find_first_above(
        np.array(values, dtype=np.int64), starts, np.full(len(starts), threshold)
    )
    expected = [
        next(
            (i for i in range(start, len(values)) if values[i] > threshold), len(values)
        )
        for start in starts
    ]
    assert actual.tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 30), min_size=1, max_size=12), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_counts_are_independent_of_batch_boundaries(times_by_key, batch_size):
    rows = [
        {"key": k, "_at": t, "_until": t + 6, "_weight": 1}
        for k, times in enumerate(times_by_key)
        for t in times
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    result = pa.Table.from_batches(count_in_batches(iter(batches), ["key"]))
    assert result["window_count"].to_pylist() == [
        n for times in times_by_key for n in compute_expected_counts(times, 6)
    ]


def test_history_rebuild_bounds_python_group_size_regardless_of_partition_size(spark):
    def count_with_size_check(batches, keys):
        if batches := list(batches):
            group_sizes = (
                pa.Table.from_batches(batches)
                .group_by(keys)
                .aggregate([([], "count_all")])["count_all"]
            )
            if max(group_sizes.to_pylist()) > 125_000:
                raise MemoryError("the group is too large for a worker")
        return count_in_batches(batches, keys)

    records_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 10)) AS record_key",
        "timestamp_seconds(id) AS record_ts",
        "0 AS partition_no",
        "id AS offset_no",
    )
    single_partition = session_settings(spark, {"spark.sql.shuffle.partitions": 1})
    with single_partition, patch.object(
        velocity, "count_in_batches", count_with_size_check
    ):
        history = dict(rows_of(velocity.get_latest_timestamps(records_df, 60, 5)))
    cold_key_history = {
        str(key): [1000 * n for n in range(399_950 + key, 400_000, 10)]
        for key in range(1, 10, 2)
    }
    assert history == {
        "hot": [1000 * n for n in range(399_990, 400_000, 2)],
        **cold_key_history,
    }

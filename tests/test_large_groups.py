"""Tests that splitting large groups does not change ordered groups, joins, percentiles or connected components."""

import math
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tellerwatch.operators.components import connected_components
from tellerwatch.operators.numbering import with_row_index
from tellerwatch.operators.ordered import SLICE_COLUMN, ordered_groups
from tellerwatch.operators.percentiles import exact_percentiles
from tellerwatch.operators.skew import GROUP_LIMIT_CONFIG_KEY, salted_join
from tellerwatch.session import session_settings
from tests.support import assert_same_rows, make_dataframe, rows_of, values_of


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    group_sizes = {"hot": 60, None: 25, "warm": 7, "cold": 1}
    records = [
        {
            "key": key,
            "seq": index**7 or None,
            "value": rng.randrange(-50, 50),
            "note": rng.choice([None, "x"]),
        }
        for key, size in group_sizes.items()
        for index in range(size)
    ]
    return make_dataframe(
        spark,
        "key string, seq bigint, value bigint, note string",
        rng.sample(records, len(records)),
    )


def test_ordered_groups_match_window_functions(rows, any_group_limit):
    groups = ordered_groups(rows, ["key"], ["seq"])
    window = Window.partitionBy("key").orderBy("seq")

    def assert_matches(result, expected):
        assert_same_rows(result, rows.withColumn("out", expected))

    def to_json(result):
        return result.withColumn("out", F.to_json("out"))

    assert_matches(groups.running_sum(out=F.col("value")), F.sum("value").over(window))
    assert_matches(groups.running_max(out=F.col("value")), F.max("value").over(window))
    assert_matches(
        to_json(groups.previous("out", "seq", "note")),
        F.to_json(F.lag(F.struct("seq", "note")).over(window)),
    )
    assert_matches(
        to_json(groups.following("out", "seq", "note")),
        F.to_json(F.lead(F.struct("seq", "note")).over(window)),
    )


def test_rows_are_numbered_in_order_without_gaps(rows, any_group_limit):
    row_indexes = [
        row[-1] for row in rows_of(with_row_index(rows, ["key", "seq"], "place"))
    ]
    assert row_indexes == list(range(rows.count()))


def test_range_partitioned_row_index_evaluates_columns_once_and_balances_partitions(
    spark,
):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def make_payload(number):
        udf_calls.add(1)
        return str(number)

    df = spark.range(2_000).withColumn("payload", make_payload("id"))
    with session_settings(spark, {GROUP_LIMIT_CONFIG_KEY: 200}):
        numbered = rows_of(
            with_row_index(df, ["id"], "place").withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert [row[:3] for row in numbered] == [(n, str(n), n) for n in range(2_000)]
    assert udf_calls.value == 2_000
    assert max(Counter(partition_id for *_, partition_id in numbered).values()) < 300


def test_results_are_deterministic_when_task_retries_reorder_rows(
    spark, any_group_limit
):
    def reorder_and_fail_first_attempt(batches):
        yield from (batch.sample(frac=1) for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = spark.range(50, numPartitions=2).mapInPandas(
        reorder_and_fail_first_attempt, "id bigint"
    )
    assert rows_of(with_row_index(df, ["id"], "place")) == [(n, n) for n in range(50)]
    totals = ordered_groups(df, [], ["id"]).running_sum(total=F.col("id"))
    assert rows_of(totals) == [(n, n * (n + 1) // 2) for n in range(50)]


def test_only_hot_key_is_split_and_no_slice_exceeds_group_limit(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 2000)
    )
    with session_settings(spark, {GROUP_LIMIT_CONFIG_KEY: 1000}):
        groups = ordered_groups(df, ["key"], ["id"])
    assert 10_000 <= groups.split.count() < 10_100
    assert groups.rows.count() == 30_000
    assert (
        groups.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        <= 1000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, any_group_limit, how):
    lookup = make_dataframe(
        spark,
        "key string, owner string",
        [{"key": key, "owner": key * 2} for key in ("hot", "cold", "x")],
    )
    assert_same_rows(
        salted_join(rows, lookup, ["key"], ["seq"], how), rows.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr("if(id % 3 = 0, 0, id) AS id")
    settings = {
        GROUP_LIMIT_CONFIG_KEY: 1000,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
    }
    with session_settings(spark, settings):
        joined = salted_join(df, spark.range(30_000), ["id"], ["id"])
        partition_sizes = Counter(
            values_of(joined.withColumn("task", F.spark_partition_id()), "task")
        )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 10_000 / 3


def test_exact_percentiles_use_nearest_rank(rows, any_group_limit):
    keyed = rows.dropna(subset="key")
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result = exact_percentiles(
        keyed.groupBy("key", "value").count(), ["key"], "value", "count", percentiles
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in rows_of(keyed.groupBy("key").agg(F.collect_list("value")))
    ]
    assert rows_of(result) == expected


def test_connected_components_handle_long_chains_and_large_stars(
    spark, any_group_limit
):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(120)]
    star = [(f"star{n}", "star0") for n in range(1, 60)]
    cycles = [
        ("pair0", "pair1"),
        ("pair1", "pair0"),
        ("ring0", "ring1"),
        ("ring1", "ring2"),
        ("ring2", "ring0"),
    ]
    edges = [
        {"left": left, "right": right}
        for left, right in [*chain, *star, *cycles, ("loop", "loop")]
    ]
    labels = connected_components(
        make_dataframe(spark, "left string, right string", edges)
    )
    components = labels.groupBy("component").agg(
        F.collect_set(F.substring("node", 1, 4)).alias("kinds"), F.count("*")
    )
    assert rows_of(components.drop("component")) == [
        (["chai"], 121),
        (["pair"], 2),
        (["ring"], 3),
        (["star"], 60),
    ]

"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators.retention import STANDARD_POLICY
from tellerwatch.plans import alerts, fraud, logs, monitoring, topics
from tellerwatch.session import session_settings
from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.scratch import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    prefilter_by_batch,
)

AUTO_BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def test_amount_rule_uses_predicate_pushdown_and_column_pruning_without_shuffle(
    plan_of,
):
    plan = plan_of(fraud.amount_alerts)
    assert "GreaterThan(amount,10000.00)" in plan
    assert "metadata" not in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [fraud.velocity_counts_by_arrival, fraud.velocity_counts_by_time]
)
def test_velocity_counts_use_one_shuffle(plan_of, query):
    assert plan_of(query).count("Exchange") == 1


def test_broker_health_rules_share_one_metrics_scan(plan_of):
    plan = plan_of(monitoring.broker_health_alerts)
    assert plan.count("FileScan") == 1
    assert "In(metric, [" in plan


def test_filter_on_decoded_fields_parses_json_once(plan_of):
    plan = plan_of(alerts.notification_counts)
    assert (
        plan.count("from_json(StructField"),
        plan.count("StructField(salert_id"),
    ) == (1, 1)
    assert "EqualTo(topic,bank.notifications.v1)" in plan
    assert "Python" not in plan + plan_of(logs.service_errors)


def test_retention_cutoffs_are_pushed_down_to_scan(plan_of):
    def read_retained_records(spark, data_dir):
        return read_table(spark, data_dir, "topic_records").where(
            ~STANDARD_POLICY.has_expired(timestamp_literal())
        )

    assert "GreaterThanOrEqual(record_ts," in plan_of(read_retained_records)


def test_recent_alerts_apply_window_group_limit_before_shuffle(plan_of):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(alerts.recent_alerts).splitlines()
    )


def test_consumer_lag_uses_broadcast_joins_and_prunes_payload(spark, plan_of):
    with session_settings(spark, AUTO_BROADCAST_DISABLED_CONF):
        plan = plan_of(topics.consumer_lag)
    assert plan.count("BroadcastHashJoin") == 2
    assert "payload" not in plan


@pytest.mark.parametrize(("limit", "rows_left"), [(10, 10), (9, 1000)])
def test_prefilter_applies_only_when_batch_is_within_broadcast_limit(
    spark, limit, rows_left
):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert (
            prefilter_by_batch(spark.range(10), spark.range(1000)).count() == rows_left
        )


def test_lookup_over_broadcast_limit_allows_adaptive_skew_join(spark, capsys):
    settings = {
        **AUTO_BROADCAST_DISABLED_CONF,
        BROADCAST_LIMIT_SETTING: 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, settings):
        joined = df.join(prepare_lookup(df.groupBy("key").count()), "key")
        assert joined.toArrow().num_rows == 90_000
        joined.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_wide_rows_are_not_broadcast_even_if_highly_compressible(spark, capsys):
    payloads = spark.range(1_000).selectExpr(
        "id", "struct(array(repeat('x', 35000))) AS payload"
    )
    spark.range(10**7).join(prepare_lookup(payloads), "id", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out

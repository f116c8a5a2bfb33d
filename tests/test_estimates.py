"""Tests for approximate aggregates, model scores and synthetic data against exact values and held-out labels."""

import bisect
import math
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tellerwatch.jobs import detection
from tellerwatch.names import PAYMENT_CHANNELS, POSITION_COLUMNS
from tellerwatch.operators import traffic
from tellerwatch.operators.fraud_rules import detect
from tellerwatch.plans import fraud, load_tests
from tellerwatch.plans.load_tests_sql import MESSAGE_LATENCIES
from tellerwatch.plans.shared_sql import utc_day
from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.schemas import INPUT_TABLES
from tests.builders import START, transaction
from tests.support import assert_same_rows, make_dataframe, rows_of, run_sql, values_of


@pytest.fixture
def data(data_root):
    return data_root / "sf0.1"


def compute_rank_error(sorted_values, value, target_rank):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_calibrated_thresholds_are_within_rank_error_bound(spark, data):
    sql = "SELECT coalesce(channel, 'ALL'), list(amount ORDER BY amount) FROM bank_txns GROUP BY ROLLUP (channel)"
    amounts = dict(rows_of(run_sql(sql, data)))
    result = rows_of(fraud.amount_threshold_calibration(spark, str(data)))
    assert len(result) == 3 * len(amounts)
    for channel, per_mille, count, threshold in result:
        assert count == len(amounts[channel])
        assert (
            compute_rank_error(
                amounts[channel], threshold, count * (1000 - per_mille) / 1000
            )
            <= count / 5000 + 1
        )


def test_latency_quantiles_are_within_rank_error_bound(spark, data):
    sql = f"""SELECT target_rate, list(latency_us ORDER BY latency_us) FROM ({MESSAGE_LATENCIES})
        WHERE latency_us IS NOT NULL GROUP BY target_rate"""
    latencies = dict(rows_of(run_sql(sql, data)))
    result = rows_of(load_tests.load_latency_quantiles(spark, str(data)))
    assert len(result) == 4 * len(latencies)
    for rate, per_mille, count, latency in result:
        assert count == len(latencies[rate])
        assert (
            compute_rank_error(latencies[rate], latency, count * per_mille / 1000)
            <= count / 2000 + 1
        )


def test_distinct_key_estimates_are_within_five_percent(spark, data):
    sql = f"SELECT {utc_day('record_ts')}, list(record_key) FROM bank_txns WHERE record_key IS NOT NULL GROUP BY ALL"
    keys_by_day = dict(rows_of(run_sql(sql, data)))
    result = rows_of(fraud.velocity_state_growth(spark, str(data)))
    assert [row[:2] for row in result] == [
        (day, len(day_keys)) for day, day_keys in keys_by_day.items()
    ]
    for day, _, *estimates in result:
        for estimate, days in zip(estimates, (1, 7, 10_000), strict=True):
            exact = {
                key
                for date in keys_by_day
                if day - timedelta(days) < date <= day
                for key in keys_by_day[date]
            }
            assert estimate == pytest.approx(len(exact), rel=0.05, abs=2)


def test_model_beats_amount_baseline_on_holdout_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    transactions = read_table(spark, data_dir, "bank_txns")
    is_training = F.col("record_ts") < fraud.TRAINING_CUTOFF
    scores = fraud.fraud_score_model(spark, data_dir)
    assert (
        scores.where(F.col("score").between(0, 1)).count()
        == transactions.where(~is_training).count()
    )

    held_out = scores.join(transactions, list(POSITION_COLUMNS)).dropna(
        subset="confirmed_fraud"
    )
    score, amount, label = map(
        pd.Series,
        zip(*rows_of(held_out, "score", "amount", "confirmed_fraud"), strict=True),
    )
    assert (
        compute_roc_auc(score, label)
        > compute_roc_auc(amount.astype(float), label) + 0.1
    )
    assert score.mean() == pytest.approx(label.mean(), abs=0.03)

    flipped = transactions.withColumn(
        "confirmed_fraud", F.col("confirmed_fraud") == is_training
    ).repartition(5)
    assert rows_of(
        detection.train_and_score(flipped, fraud.TRAINING_CUTOFF, f"{tmp_path}/model")
    ) == rows_of(scores)


def test_model_trained_without_labels_scores_all_rows(spark, tmp_path):
    df = make_dataframe(
        spark,
        INPUT_TABLES["bank_txns"],
        [transaction(0), transaction(1, record_key=None, channel="NEW")],
    )
    detection.train_and_score(df, START, f"{tmp_path}/model")
    assert values_of(
        detection.score_with_saved_model(df, f"{tmp_path}/model"), "score"
    ) == [0.5, 0.5]


def test_load_table_has_expected_distribution(spark, data):
    table = load_tests.load_table_build(spark, str(data)).toArrow().to_pandas()
    account_ids = set(
        values_of(read_table(spark, str(data), "bank_accounts"), "account_id")
    )
    count = 20 * len(account_ids)
    assert sorted(table.sequence_no) == list(range(1, count + 1))
    assert table.txn_id.is_unique
    assert set(table.account_id) == account_ids
    assert max(Counter(table.account_id).values()) < 50
    assert set(table.merchant_id.dropna()) == {f"MERCH-{n}" for n in range(1000)}
    assert set(zip(table.currency, table.source, strict=True)) == {("USD", "synthetic")}

    is_large = table.amount.between(10_000, 50_000)
    assert (is_large | table.amount.between(5, 2_000)).all()
    expected_shares = [
        (is_large, 0.1),
        (table.amount > 30_000, 0.05),
        (table.merchant_id.isna(), 0.5),
        (is_large & table.merchant_id.isna() & (table.txn_type == "DEBIT"), 0.035),
        *(
            (table.txn_type == txn_type, share)
            for txn_type, share in {
                "DEBIT": 0.7,
                "CREDIT": 0.15,
                "TRANSFER": 0.15,
            }.items()
        ),
        *((table.channel == channel, 0.25) for channel in PAYMENT_CHANNELS),
    ]
    for mask, share in expected_shares:
        assert mask.mean() == pytest.approx(
            share, abs=5 * math.sqrt(share * (1 - share) / count)
        )


def test_generated_rows_are_independent_of_account_partitioning(
    spark, data_root, any_group_limit
):
    accounts = read_table(spark, str(data_root / "sf0.001"), "bank_accounts")
    generated = [
        traffic.generate_transactions(df, 500, now=START)
        for df in (accounts, accounts.repartition(7))
    ]
    assert_same_rows(*generated)


def test_generated_traffic_matches_target_rate_and_triggers_rules(spark):
    transactions = traffic.generate_transactions(
        traffic.build_account_pool(spark, 20), 2001, now=START, per_second=100
    )
    assert rows_of(transactions.agg(F.min("record_ts"), F.max("record_ts"))) == [
        (START, START + timedelta(seconds=20))
    ]
    alert_counts = Counter(values_of(detect(transactions), "rule_name"))
    assert alert_counts["VELOCITY_WINDOW"] == 20
    assert 100 <= alert_counts["AMOUNT_THRESHOLD"] <= 400

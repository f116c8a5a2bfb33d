"""Tests for the fraud rules in batch mode."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerwatch.jobs.detection import backfill_alerts
from tellerwatch.operators.fraud_rules import (
    AMOUNT_RULE,
    VELOCITY_RULE,
    DetectorSettings,
    amount_alerts,
    detect,
    build_alerts,
)
from tellerwatch.sources import schemas
from tests.builders import transaction, uid
from tests.support import make_dataframe, rows_of, values_of


@pytest.fixture
def transactions(spark):
    return lambda rows: make_dataframe(spark, schemas.TRANSACTION_RECORD, rows)


def test_amount_thresholds_are_exclusive(transactions):
    amounts = ["-50000.00", "9999.99", "10000.00", "10000.01", "20000.00", "20000.01"]
    alerts = amount_alerts(
        transactions(transaction(n, amount=amount) for n, amount in enumerate(amounts))
    )
    assert [
        (str(amount), severity)
        for amount, severity in rows_of(alerts, "amount", "severity")
    ] == [
        ("10000.01", "MEDIUM"),
        ("20000.00", "MEDIUM"),
        ("20000.01", "HIGH"),
    ]


@pytest.mark.parametrize(
    ("threshold", "shown"),
    [("10000", "10000"), ("10000.00", "10000.00"), ("1E+4", "10000")],
)
def test_details_show_the_threshold_as_configured(transactions, threshold, shown):
    alerts = amount_alerts(
        transactions([transaction(0, amount="15000")]),
        DetectorSettings(Decimal(threshold)),
    )
    assert alerts.first().details == {
        "amount": "15000.00",
        "channel": "ATM",
        "threshold": shown,
    }


def test_velocity_fires_once_per_burst_and_per_key(transactions):
    bursts = (
        [(1, n / 10) for n in range(7)]
        + [(2, n / 10) for n in range(4)]
        + [(1, 65 + n / 10) for n in range(5)]
    )
    alerts = detect(
        transactions(
            transaction(n, second, holder=holder)
            for n, (holder, second) in enumerate(bursts)
        )
    )
    assert rows_of(alerts, "offset_no", "account_id", "severity") == [
        (4, uid(1), "MEDIUM"),
        (15, uid(1), "MEDIUM"),
    ]
    details = {
        "amount": "50.00",
        "burst_size": "5",
        "channel": "ATM",
        "limit": "5",
        "window_seconds": "60",
    }
    assert alerts.first().details == details


def test_keyed_record_can_trigger_all_rules_and_null_key_only_stateless_rules(
    transactions,
):
    def detect_foreign_currency(df):
        return build_alerts(
            df.where(F.col("currency") != "USD"),
            "FOREIGN",
            F.lit("LOW"),
            {"home": "USD"},
        )

    rows = [
        transaction(0),
        transaction(1, 9, "500", currency="EUR"),
        transaction(2, 9, "500", record_key=None),
    ]
    alerts = detect(
        transactions(rows),
        DetectorSettings(Decimal(100), limit=2, window_seconds=10),
        [detect_foreign_currency],
    )
    expected = [(1, AMOUNT_RULE), (1, "FOREIGN"), (1, VELOCITY_RULE), (2, AMOUNT_RULE)]
    assert rows_of(alerts, "offset_no", "rule_name") == expected
    assert len(set(values_of(alerts, "alert_id"))) == 4


def test_backfill_inserts_only_new_alerts(transactions, tmp_path):
    first_batch = [
        transaction(0, amount="15000"),
        transaction(1, amount="25000", txn_id=uid(5000)),
    ]
    backfill_alerts(transactions(first_batch), str(tmp_path))
    stored = backfill_alerts(
        transactions([*first_batch, transaction(2, amount="30000")]), str(tmp_path)
    )
    assert rows_of(stored, "offset_no", "severity", "firings") == [
        (0, "MEDIUM", 2),
        (2, "HIGH", 1),
    ]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="limit"):
        DetectorSettings(limit=0)

"""Fraud detection over archived transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators import fraud_score
from tellerwatch.operators.fraud_rules import (
    DEFAULT_SETTINGS,
    DetectorSettings,
    Rule,
    detect,
)
from tellerwatch.operators.picks import first_per_key
from tellerwatch.sources.scratch import materialize, scratch_scope
from tellerwatch.sources.tables import Table

BACKFILLED_ALERT_SCHEMA = """
    alert_id string, rule_name string, txn_id string, account_id string, severity string, amount decimal(14,2),
    details map<string,string>, detected_at timestamp, record_ts timestamp, partition_no int, offset_no bigint,
    firings bigint
"""


@scratch_scope()
def backfill_alerts(
    transactions: DataFrame,
    path: str,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    extra_rules: Sequence[Rule] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Run the fraud rules over archived records, append new alerts to the table at `path`, and return the table.

    Alerts are deduplicated per transaction and rule, keeping the first record that triggered the rule.
    """
    table = Table(transactions.sparkSession, path, BACKFILLED_ALERT_SCHEMA)
    rule_matches = detect(transactions, settings, extra_rules).drop(
        "record_key", "channel"
    )
    alerts = first_per_key(
        rule_matches, ["alert_id"], POSITION_COLUMNS, firings=F.count("*")
    )
    table.append(
        alerts.join(table.read(), "alert_id", "left_anti").withColumn(
            "detected_at", timestamp_literal(now)
        )
    )
    return table.read()


def train_and_score(
    transactions: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on labeled records before `cutoff`, save the model to a new directory, and score records from then on."""
    features = materialize(
        fraud_score.with_features(transactions, keep=["txn_id", "confirmed_fraud"])
    )
    is_before_cutoff = F.col("record_ts") < timestamp_literal(cutoff)
    fraud_score.train(features.where(is_before_cutoff)).save(model_path)
    return _score_features(features.where(~is_before_cutoff), model_path)


def score_with_saved_model(transactions: DataFrame, model_path: str) -> DataFrame:
    """Score transaction records with a model saved by `train_and_score`."""
    return _score_features(
        fraud_score.with_features(transactions, keep=["txn_id"]), model_path
    )


def _score_features(features: DataFrame, model_path: str) -> DataFrame:
    return fraud_score.score(features, PipelineModel.load(model_path)).select(
        *POSITION_COLUMNS, "txn_id", "score"
    )

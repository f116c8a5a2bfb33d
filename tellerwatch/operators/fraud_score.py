"""Fraud scoring with logistic regression on binary transaction features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import utc_hour
from tellerwatch.names import PAYMENT_CHANNELS, POSITION_COLUMNS, TRANSACTION_TYPES
from tellerwatch.operators.fraud_rules import DEFAULT_SETTINGS
from tellerwatch.operators.velocity import with_arrival_counts

HOME_CURRENCY = "USD"

_AMOUNT_SPLITS = (100, 2_000, 10_000, 20_000)
_VELOCITY_SPLITS = (1, 2, 3, 4, 7)
_HOUR_SPLITS = (2, 4, 5, 11, 17, 21)
_REGULARIZATION = 0.002
_TOLERANCE = 1e-3


def with_features(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each record's partition, offset, timestamp and `keep` columns, along with the model features.

    Velocity is counted in arrival order, so no feature leaks information from later records or labels.
    """
    projected = records.select(
        *POSITION_COLUMNS,
        "record_key",
        "record_ts",
        "amount",
        "currency",
        "txn_type",
        "channel",
        *keep,
    )
    with_counts = with_arrival_counts(projected, DEFAULT_SETTINGS.window_seconds)
    features = [
        F.coalesce(feature, F.lit(False)).alias(name)
        for name, feature in _build_feature_columns().items()
    ]
    return with_counts.select(*POSITION_COLUMNS, "record_ts", *keep, *features)


def train(examples: DataFrame, label_column: str = "confirmed_fraud") -> PipelineModel:
    """Fit the model on the output of `with_features`, ignoring rows where `label_column` is null.

    The binary features have roughly ten thousand possible combinations, so a training set of any size aggregates
    to a small table of counts in one pass. Sorting that table before fitting makes training deterministic.
    """
    feature_names = list(_build_feature_columns())
    labelled = examples.where(F.col(label_column).isNotNull())
    counts = labelled.groupBy(
        *feature_names, F.col(label_column).cast("double").alias("label")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit well defined when one or both classes are missing.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(False).alias(name) for name in feature_names),
        F.col("id").alias("label"),
        F.lit(0.5).alias("count"),
    )
    weighted_examples = (
        counts.unionByName(prior)
        .repartition(1)
        .sortWithinPartitions(*feature_names, "label", "count")
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=_TOLERANCE, family="binomial"
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            regression,
        ]
    ).fit(weighted_examples)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted fraud probability as `score` to the output of `with_features`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        **{
            f"channel_{channel}": F.col("channel") == channel
            for channel in PAYMENT_CHANNELS
        },
        **{
            f"type_{txn_type}": F.col("txn_type") == txn_type
            for txn_type in TRANSACTION_TYPES
        },
        **{
            f"amount_above_{split}": F.col("amount") > split for split in _AMOUNT_SPLITS
        },
        **{
            f"velocity_above_{split}": F.col("window_count") > split
            for split in _VELOCITY_SPLITS
        },
        **{
            f"hour_after_{split}": utc_hour(F.col("record_ts")) > split
            for split in _HOUR_SPLITS
        },
        "foreign_currency": F.col("currency") != HOME_CURRENCY,
    }

"""Long-term trend analysis: soak test samples, drift and disk usage forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import SECONDS_PER_HOUR
from tellerwatch.operators import metrics
from tellerwatch.operators.metrics import value_of
from tellerwatch.operators.series import (
    SERIES_KEYS,
    STEP_SECONDS,
    is_finite,
    readings,
    sample_step,
    step_start,
)
from tellerwatch.sources.scratch import prepare_lookup, materialize

SOAK_SERIES = (metrics.NOTIFIER_HEAP, metrics.BROKER_LOG_SIZE, metrics.NOTIFIER_LAG)

_NOISE_FLOOR = 1e-9


def soak_samples(samples: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Return notifier heap, broker log size and notifier lag for each active site, once per sampling interval."""
    interval_samples = samples.where(
        is_finite()
        & (F.pmod(sample_step() * STEP_SECONDS, F.lit(interval_seconds)) == 0)
    )
    active_sites = interval_samples.select("site", sample_step())
    return (
        readings(interval_samples, SOAK_SERIES)
        .unionByName(active_sites, allowMissingColumns=True)
        .groupBy("site", step_start())
        .agg(
            F.bround(F.sum(value_of(metrics.NOTIFIER_HEAP)) / 2**20).alias(
                "notifier_heap_mb"
            ),
            F.bround(F.max(value_of(metrics.BROKER_LOG_SIZE)) / 2**30, 2).alias(
                "broker_log_gb"
            ),
            F.zeroifnull(F.sum(value_of(metrics.NOTIFIER_LAG))).alias("notifier_lag"),
        )
    )


def soak_drift(samples: DataFrame, warm_up_seconds: int = 300) -> DataFrame:
    """Fit a least-squares trend to each soak series after its warm-up. A steady increase suggests a leak."""
    is_constant = (F.count("*") > 1) & (F.min("value") == F.max("value"))
    return (
        _with_relative_steps(F.min("step"), readings(samples, SOAK_SERIES), SERIES_KEYS)
        .where(F.col("step") * STEP_SECONDS >= warm_up_seconds)
        .groupBy("site", "metric", "series")
        .agg(
            F.count("*").alias("readings"),
            F.min_by("value", "step").alias("first_reading"),
            F.max_by("value", "step").alias("last_reading"),
            F.when(is_constant, 0.0)
            .otherwise(_slope_per_hour())
            .alias("slope_per_hour"),
        )
    )


def disk_forecast(
    samples: DataFrame, threshold: float = metrics.DISK_ALERT_THRESHOLD
) -> DataFrame:
    """Return each root file system's usage trend and the hours until it reaches `threshold` (null if never)."""
    usage = metrics.disk_usage(samples).where(F.col("value").isNotNull())
    slope = F.col("slope_per_hour")
    fitted = F.col("fitted_share")
    # Using the latest step as the origin makes the intercept the current fitted value and preserves numerical precision.
    return (
        _with_relative_steps(F.max("step"), usage, ["site", "series"])
        .groupBy("site", "series")
        .agg(
            _slope_per_hour().alias("slope_per_hour"),
            F.regr_intercept("value", "step").alias("fitted_share"),
        )
        .where(slope.isNotNull())
        .withColumn(
            "hours_left",
            F.when(fitted >= threshold, 0.0).when(
                slope > 0, (threshold - fitted) / slope
            ),
        )
    )


def _with_relative_steps(
    origin: Column, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Make each series' steps relative to `origin`, an aggregate over those steps.

    Unlike a window function, aggregating and joining keeps a long series distributed across tasks.
    """
    materialized = materialize(
        df.select(F.struct(*keys).alias("identity"), "step", "value")
    )
    origins = prepare_lookup(
        materialized.groupBy("identity").agg(origin.alias("origin"))
    )
    return materialized.join(origins, "identity").select(
        "identity.*", F.expr("step - origin AS step"), "value"
    )


def _slope_per_hour() -> Column:
    slope = F.regr_slope("value", "step") * (SECONDS_PER_HOUR / STEP_SECONDS)
    return F.when(F.abs(slope) < _NOISE_FLOOR, 0.0).otherwise(slope)

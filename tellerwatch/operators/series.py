"""Time series operators: sample selection, downsampling, counter rates and histogram quantiles.

A *series* is identified by its metric, site and label set. Time is bucketed into 15-second *steps*, indexed
from the epoch, and a *reading* is the latest finite sample of a series in a step. Samples are downsampled
to readings before any shuffle, so a window over a series sees at most 5,760 rows per day of history,
regardless of the scrape frequency or the number of duplicate samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of, any_of
from tellerwatch.functions.text import full_match
from tellerwatch.functions.times import (
    SECONDS_PER_DAY,
    floor_div,
    seconds_between,
    time_bucket,
    time_bucket_start,
)

STEP_SECONDS = 15
SERIES_KEYS = ["series", "metric", "site"]

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_RANK_TOLERANCE = 1e-9
_READINGS_PER_TASK = 250_000


def label(name: str) -> Column:
    """Return the value of a sample's label, or an empty string if it is missing or null."""
    return F.coalesce(F.col("labels")[name], F.lit(""))


def format_series_labels() -> Column:
    """Format a sample's labels as comma-separated name=value pairs, sorted by name."""

    def format_label(entry: Column) -> Column:
        return F.concat(entry["key"], F.lit("="), F.coalesce(entry["value"], F.lit("")))

    return F.array_join(
        F.transform(F.sort_array(F.map_entries("labels")), format_label), ","
    )


def is_finite() -> Column:
    """Return whether a sample has a value that is neither NaN nor infinite."""
    return F.abs("sample_value") < float("inf")


def sample_step() -> Column:
    """Return the index of the step that contains a sample."""
    return time_bucket(F.col("ts"), STEP_SECONDS).alias("step")


def step_start(step: str | Column = "step") -> Column:
    """Return the start timestamp of a step."""
    return time_bucket_start(
        F.col(step) if isinstance(step, str) else step, STEP_SECONDS
    ).alias("step_ts")


def day_of(step: Column) -> Column:
    """Return the index of the UTC day that contains a step."""
    return floor_div(step, SECONDS_PER_DAY // STEP_SECONDS)


@dataclass(frozen=True)
class Selector:
    """Selects series by metric name and label filters."""

    metric: str
    allowed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    refused: tuple[tuple[str, tuple[str, ...]], ...] = ()
    patterns: tuple[tuple[str, str], ...] = ()

    def having(self, name: str, *values: str) -> Selector:
        """Filter to series whose label is in `values`."""
        return replace(self, allowed=(*self.allowed, (name, values)))

    def excluding(self, name: str, *values: str) -> Selector:
        """Filter to series whose label is not in `values`."""
        return replace(self, refused=(*self.refused, (name, values)))

    def matching(self, name: str, pattern: str) -> Selector:
        """Filter to series whose label fully matches a regular expression."""
        return replace(self, patterns=(*self.patterns, (name, pattern)))

    def matches(self) -> Column:
        """Return whether a sample belongs to a selected series."""
        return all_of(
            [
                self.has_metric(),
                *(label(name).isin(*values) for name, values in self.allowed),
                *(~label(name).isin(*values) for name, values in self.refused),
                *(full_match(label(name), pattern) for name, pattern in self.patterns),
            ]
        )

    def has_metric(self) -> Column:
        """Return whether a sample or reading has this selector's metric name."""
        return F.col("metric") == self.metric


def select_samples(samples: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return the finite samples of the selected series. The metric name filter is pushed down to the scan."""
    return samples.where(
        _metric_name_filter(selectors)
        & is_finite()
        & any_of(selector.matches() for selector in selectors)
    )


def readings(
    samples: DataFrame,
    selectors: Sequence[Selector],
    *labels: str,
    **derived_columns: Column,
) -> DataFrame:
    """Return the latest `ts` and `value` per selected series and `step`, breaking ties by the highest value.

    The given `labels` are added as columns, as are `derived_columns`, which are expressions over a sample's
    metric and labels.
    """
    extra_columns = {**{name: label(name) for name in labels}, **derived_columns}
    labeled = select_samples(samples, selectors).withColumns(
        {"series": format_series_labels(), **extra_columns}
    )
    latest = F.max(F.struct("ts", F.col("sample_value").alias("value"))).alias("latest")
    # This is a sort-based aggregation. A leading hash key avoids most comparisons of long, similar label strings.
    grouped = labeled.groupBy(
        F.hash(*SERIES_KEYS).alias("_hash"), sample_step(), *SERIES_KEYS, *extra_columns
    ).agg(latest)
    return grouped.select("step", *SERIES_KEYS, *extra_columns, "latest.*")


def estimate_rate_tasks(samples: DataFrame, selectors: Sequence[Selector]) -> int:
    """Estimate the task count needed to bound the readings per task. Eagerly scans the metric column."""
    sample_count = samples.where(_metric_name_filter(selectors)).count()
    return max(
        math.ceil(sample_count / _READINGS_PER_TASK),
        samples.sparkSession.sparkContext.defaultParallelism,
    )


def counter_rates(
    counters: DataFrame, range_seconds: int, num_partitions: int | None = None
) -> DataFrame:
    """Compute each counter's `per_second` rate and number of `resets` over a trailing window.

    A decrease is treated as a reset to zero. The increase is divided by the observed time span, so a rate
    needs two readings and is never extrapolated. Each series is partitioned by day, and the readings in a
    day's lookback range are replicated into its partition.

    For large inputs, set `num_partitions` with `estimate_rate_tasks`. Spark sizes tasks by compressed bytes, and
    sorting repetitive label strings takes many times that much memory.
    """
    step = F.col("step")
    lookback_steps = range_seconds // STEP_SECONDS - 1
    series_window = Window.partitionBy(*SERIES_KEYS, "_day").orderBy(step)
    trailing_window = series_window.rangeBetween(-lookback_steps, 0)
    previous_value = F.lag("value").over(series_window)
    by_day = counters.withColumn(
        "_day", F.explode(F.sequence(day_of(step), day_of(step + lookback_steps)))
    )
    partitioned = (
        by_day
        if num_partitions is None
        else by_day.repartition(num_partitions, *SERIES_KEYS, "_day")
    )
    with_resets = partitioned.withColumn(
        "_lost", F.when(F.col("value") < previous_value, previous_value)
    )
    windowed = with_resets.withColumns(
        {
            "_first": F.first(F.struct("ts", "value", "_lost")).over(trailing_window),
            "_all_lost": F.sum("_lost").over(trailing_window),
            "_all_resets": F.count("_lost").over(trailing_window),
        }
    )
    # Exclude a reset detected at the window's first reading, since it happened before the window.
    reset_correction = F.zeroifnull("_all_lost") - F.zeroifnull("_first._lost")
    resets = F.col("_all_resets") - F.col("_first._lost").isNotNull().cast("int")
    elapsed_seconds = seconds_between(F.col("_first.ts"), F.col("ts"))
    return windowed.where(
        (elapsed_seconds > 0) & (F.col("_day") == day_of(step))
    ).select(
        *counters.drop("ts", "value").columns,
        (
            (reset_correction - F.col("_first.value") + F.col("value"))
            / elapsed_seconds
        ).alias("per_second"),
        resets.cast("int").alias("resets"),
    )


def parse_bucket_bound(le_label: Column) -> Column:
    """Parse a histogram bucket's `le` label as a double: infinity for +Inf, null for other non-numeric values."""
    return F.when(le_label == "+Inf", float("inf")).when(
        full_match(le_label, _NUMBER), le_label.try_cast("double")
    )


def histogram_quantile(
    buckets: DataFrame, keys: Sequence[str], quantile: float, output_column: str
) -> DataFrame:
    """Estimate a quantile per key from cumulative buckets with an upper `bound` and a `per_second` rate.

    Rates with the same bound are summed, then made monotonic in case a missed scrape left one below a lower
    bucket's. The quantile is interpolated within its bucket and capped at the highest finite bound.
    The result is null if there is no traffic, no +Inf bucket or no finite bucket.
    """
    bound_window = Window.partitionBy(*keys).orderBy("bound")
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bound = F.col("bound")
    cumulative_rate = F.col("level")
    rank = F.col("rank")
    is_inf_bucket = bound == float("inf")
    monotonic_buckets = (
        buckets.groupBy(*keys, bound)
        .agg(F.sum("per_second").alias("level"))
        .withColumn("level", F.max(cumulative_rate).over(bound_window))
        .withColumns(
            {
                "rank": F.max(F.when(is_inf_bucket, cumulative_rate)).over(full_window)
                * quantile,
                "lower_bound": F.lag(bound).over(bound_window),
                "lower_level": F.lag(cumulative_rate, default=0.0).over(bound_window),
            }
        )
    )
    bucket_start = F.zeroifnull("lower_bound")
    fraction = F.least(
        F.try_divide(
            rank - F.col("lower_level"), cumulative_rate - F.col("lower_level")
        ),
        F.lit(1.0),
    )
    estimate = F.when(is_inf_bucket, F.col("lower_bound")).otherwise(
        bucket_start + (bound - bucket_start) * fraction
    )
    reaches_rank = (rank > 0) & (cumulative_rate >= rank * (1 - _RANK_TOLERANCE))
    return monotonic_buckets.groupBy(*keys).agg(
        F.min_by(estimate, F.when(reaches_rank, bound)).alias(output_column)
    )


def _metric_name_filter(selectors: Sequence[Selector]) -> Column:
    return F.col("metric").isin(sorted({selector.metric for selector in selectors}))

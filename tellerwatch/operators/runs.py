"""Find runs of consecutive steps (gaps and islands), represented as rows with `first_step` and `last_step`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.operators.series import day_of


def find_maximal_runs(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the maximal runs in each key's distinct steps.

    Each day is processed independently. Only runs that touch a day boundary, at most two per key and day, are
    merged in a single task.
    """
    daily_runs_df = find_runs_per_key(
        steps_df.withColumn("_day", day_of(F.col("step"))), [*keys, "_day"]
    )
    is_interior = day_of(F.col("first_step") - 1) == day_of(F.col("last_step") + 1)
    return merge_runs(
        daily_runs_df.withColumn("_day", F.when(is_interior, F.col("_day"))),
        [*keys, "_day"],
    ).drop("_day")


def find_runs_per_key(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the runs in each key's distinct steps. `keys` should include a time bucket to bound the group size."""
    return merge_runs(
        steps_df.withColumns({"first_step": F.col("step"), "last_step": F.col("step")}),
        keys,
    )


def merge_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent runs per key. Input runs must not overlap.

    A run's last step minus the cumulative run length is the number of steps skipped so far. Two runs share
    this value if and only if there is no gap between them.
    """
    cumulative_length = F.sum(F.col("last_step") - F.col("first_step") + 1).over(
        Window.partitionBy(*keys).orderBy("first_step")
    )
    return (
        runs_df.withColumn("_skipped", F.col("last_step") - cumulative_length)
        .groupBy(*keys, "_skipped")
        .agg(
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
        .drop("_skipped")
    )

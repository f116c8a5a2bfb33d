"""Exact and approximate percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.sources.scratch import prepare_lookup

SKETCH_ACCURACY = 20_000


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per non-null key, with one column per entry in `percentiles`.

    `histogram_df` has one row per key and `value_col`, with its frequency in `weight_col`; null values
    are ignored. The p-th percentile of n values is the value at ascending rank ceiling(p * n / 100). Unlike Spark's
    `percentile`, this never holds a group's values in one task's memory.
    """
    counts_df = histogram_df.where(F.col(value_col).isNotNull()).select(
        *keys, value_col, weight_col
    )
    group_sizes_df = prepare_lookup(
        counts_df.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    )
    ranked_df = ordered_groups(counts_df, keys, [value_col]).running_sum(
        _rank=F.col(weight_col)
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("_rank") * 100 >= F.col("_size") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        ranked_df.join(group_sizes_df, list(keys)).groupBy(*keys).agg(*percentile_exprs)
    )


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, per_milles: Sequence[int]
) -> DataFrame:
    """Return an approximate quantile per key and `per_mille`, with the exact non-null count in `measured`.

    The quantile is one of the group's n values, with a rank error of at most n / `SKETCH_ACCURACY`.
    Sketches are shuffled instead of raw values.
    """
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("measured"),
            F.percentile_approx(value_col, probabilities, SKETCH_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("per_mille", F.lit(list(per_milles)))
    )
    return quantiles_df.select(
        *keys, "measured", F.inline(F.arrays_zip("per_mille", value_col))
    )

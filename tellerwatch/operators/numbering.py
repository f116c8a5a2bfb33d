"""Assign consecutive row indexes in sort order without shuffling all rows to a single partition."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.operators.ordered import SLICE_COLUMN
from tellerwatch.operators.skew import get_group_limit
from tellerwatch.sources.scratch import materialize

_MAX_ROWS_PER_RANGE = 500_000
_SAMPLES_PER_RANGE = 100


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based row index in ascending `order`."""
    single_bucket_df = df.withColumn("_bucket", F.lit(0))
    return with_bucket_row_index(
        single_bucket_df, "_bucket", {0: df.count()}, order, index_col
    ).drop("_bucket")


def with_bucket_row_index(
    df: DataFrame,
    bucket_col: str,
    bucket_sizes: Mapping[int, int],
    order: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Add a zero-based row index within each of a few buckets, given their row counts in `bucket_sizes`.

    If a bucket is too large for one task, the rows are range-partitioned and numbered per range. Range bounds and
    sizes depend only on the `bucket_col` and `order` columns, which must be deterministic across evaluations of `df`.
    The other columns are therefore computed and shuffled once, and never materialized.
    """
    total_rows = sum(bucket_sizes.values())
    limit = get_group_limit(df.sparkSession, total_rows, _MAX_ROWS_PER_RANGE)
    if max(bucket_sizes.values(), default=0) <= limit:
        return df.withColumn(index_col, _place([bucket_col], order))

    num_ranges = math.ceil(total_rows / limit)
    sliced_df = _assign_range_slices(
        df, F.struct(bucket_col, *order), num_ranges, total_rows
    )
    offset = F.sum("count").over(
        Window.partitionBy(bucket_col).orderBy(SLICE_COLUMN)
    ) - F.col("count")
    # Small enough to broadcast: one offset per range, plus one per bucket boundary.
    offsets_df = (
        sliced_df.groupBy(bucket_col, SLICE_COLUMN)
        .count()
        .select(bucket_col, SLICE_COLUMN, offset.alias("_shift"))
    )
    indexed_df = sliced_df.repartitionById(num_ranges, SLICE_COLUMN).withColumn(
        index_col, _place([bucket_col, SLICE_COLUMN], order)
    )
    joined_df = indexed_df.join(
        F.broadcast(offsets_df), [bucket_col, SLICE_COLUMN], "left"
    )
    return joined_df.withColumn(index_col, F.col(index_col) + F.col("_shift")).select(
        *df.columns, index_col
    )


def _place(keys: Sequence[str], order: Sequence[str]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1
    )


def _assign_range_slices(
    df: DataFrame, sort_key: Column, num_ranges: int, total_rows: int
) -> DataFrame:
    """Assign each row a slice ID for one of `num_ranges` roughly equal-sized ranges of ascending `sort_key`.

    Avoids `repartitionByRange`, which would compute full rows for its sample and resample on every execution.
    """
    sample_df = df.select(sort_key.alias("key")).sample(
        min(_SAMPLES_PER_RANGE * num_ranges / total_rows, 1.0), seed=0
    )
    sorted_keys_df = sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    bounds_expr = F.expr(
        f"transform(sequence(0L, {num_ranges - 1}), n -> get(keys, int(n * size(keys) div {num_ranges})))"
    )
    bounds_df = materialize(sorted_keys_df.select(bounds_expr.alias("bounds")))
    lower_bounds = bounds_df.scalar()
    key_type = bounds_df.schema["bounds"].dataType.elementType

    # Binary search for the last lower bound <= the key, resolving one bit of its index per iteration.
    sliced_df = df.withColumns(
        {"_key": sort_key.cast(key_type), SLICE_COLUMN: F.lit(0)}
    )
    for bit in reversed(range((num_ranges - 1).bit_length())):
        probe = F.col(SLICE_COLUMN) + 2**bit
        meets_bound = F.col("_key") >= F.get(lower_bounds, probe)
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, F.when(meets_bound, probe).otherwise(F.col(SLICE_COLUMN))
        )
    return sliced_df.drop("_key")

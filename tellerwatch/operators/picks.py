"""Select the first, last or top-k rows per key. Rows are reduced map-side, so hot keys cost no more than others."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key by `order` (nulls first), with the `totals` aggregates over all the key's rows."""
    return _select_one_per_key(F.min_by, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by `order`, with the `totals` aggregates over all the key's rows."""
    return _select_one_per_key(F.max_by, rows, keys, order, totals)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per key by `order`, with a one-based row number in `rank_col`.

    Spark plans this as a window group limit, which keeps `k` rows per key and task before the shuffle,
    for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def _select_one_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    grouped_df = rows.groupBy(*keys).agg(
        selected_row, *(total.alias(name) for name, total in totals.items())
    )
    return grouped_df.select(*keys, "_chosen.*", *totals)

"""Skew-tolerant running aggregates and lag/lead over groups of any size.

A window function processes an entire group in one task. This module checks group sizes first and
range-partitions oversized groups into consecutive *slices*. Windows run per slice, and one summary row per
slice carries state across slice boundaries. Non-skewed groups remain a single slice, so their only
overhead is skew detection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of
from tellerwatch.operators.skew import MAX_GROUP_LIMIT, detect_skew
from tellerwatch.sources.scratch import materialize

SLICE_COLUMN = "_slice"
UNSPLIT = -1

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_group_size: int = MAX_GROUP_LIMIT,
) -> OrderedGroups:
    """Group `df` by `keys` in ascending `order`, which must be unique within each group.

    `df` is evaluated more than once, so materialize it first if it comes from a shuffle. See `detect_skew` for
    how `max_group_size` is applied.
    """
    unsplit_df = df.withColumn(SLICE_COLUMN, F.lit(UNSPLIT))
    skew = detect_skew(df, keys, max_group_size)
    if skew is None:
        return OrderedGroups(unsplit_df, tuple(keys), tuple(order))
    # Range bounds are sampled, so materialize the slices to keep them stable for all downstream reads.
    partitioned_df = df.where(skew.condition).repartitionByRange(
        skew.parts, *keys, *order
    )
    split_df = materialize(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    return OrderedGroups(
        unsplit_df.where(~skew.condition).unionByName(split_df),
        tuple(keys),
        tuple(order),
        split_df,
        skew.parts,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a slice ID that is non-decreasing in each group's sort order.

    `split` is the subset of `rows` that was partitioned into `slice_count` slices, if any. Those slices are ranges
    of (keys, order), so at most one group spans any slice boundary.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    split: DataFrame | None = None
    slice_count: int = 0

    def running_sum(self, **values: Column) -> DataFrame:
        """Add the cumulative sum of each non-null value within the group, including the current row."""
        totals = {name: F.sum(value) for name, value in values.items()}
        df = self._with_carry(
            totals, lambda total: F.sum(total).over(self._earlier_slices)
        )
        return self._finish(
            df,
            {
                name: total.over(self._so_far) + F.zeroifnull(_carry_column(name))
                for name, total in totals.items()
            },
        )

    def running_max(self, **values: Column) -> DataFrame:
        """Add the cumulative maximum of each value within the group, including the current row."""
        maxima = {name: F.max(value) for name, value in values.items()}
        df = self._with_carry(
            maxima, lambda maximum: F.max(maximum).over(self._earlier_slices)
        )
        return self._finish(
            df,
            {
                name: F.greatest(maximum.over(self._so_far), _carry_column(name))
                for name, maximum in maxima.items()
            },
        )

    def previous(self, output_col: str, *columns: str) -> DataFrame:
        """Add `columns` of the group's previous row as a struct; null for the first row."""
        return self._neighbour(output_col, F.struct(*columns), F.lag, F.max_by)

    def following(self, output_col: str, *columns: str) -> DataFrame:
        """Add `columns` of the group's next row as a struct; null for the last row."""
        return self._neighbour(output_col, F.struct(*columns), F.lead, F.min_by)

    def _neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable[[Column], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        boundaries = {output_col: boundary_fn(value, F.struct(*self.order))}
        df = self._with_carry(
            boundaries, lambda boundary: offset_fn(boundary).over(self._across_slices)
        )
        return self._finish(
            df,
            {
                output_col: F.coalesce(
                    offset_fn(value).over(self._within_slice), _carry_column(output_col)
                )
            },
        )

    def _with_carry(
        self, summaries: Mapping[str, Column], carry_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate each slice, apply `carry_fn` across the group's slices, and join the result back to the rows."""
        if self.split is None:
            return self.rows.withColumns(
                {f"_carried_{name}": F.lit(None) for name in summaries}
            )
        slice_keys = [*self.keys, SLICE_COLUMN]
        summaries_df = self.split.groupBy(*slice_keys).agg(
            *(summary.alias(f"_summary_{name}") for name, summary in summaries.items())
        )
        carry_df = summaries_df.select(
            F.struct(*slice_keys).alias("_of"),
            F.count("*")
            .over(self._across_slices.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_slices"),
            *(
                carry_fn(F.col(f"_summary_{name}")).alias(f"_carried_{name}")
                for name in summaries
            ),
        )
        # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
        multi_slice_df = F.broadcast(carry_df.where(F.col("_slices") > 1))
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col("_of")[name]) for name in slice_keys
        )
        return self.rows.join(multi_slice_df, join_condition, "left").drop(
            "_of", "_slices"
        )

    @staticmethod
    def _finish(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return df.withColumns(columns).drop(
            SLICE_COLUMN, *(f"_carried_{name}" for name in columns)
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._across_slices.rowsBetween(Window.unboundedPreceding, -1)


def _carry_column(name: str) -> Column:
    return F.col(f"_carried_{name}")

"""Lag, lead and running aggregates by group, without sorting a large group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinledger.operators.skew import find_oversized_keys
from kinledger.sources.sizes import get_shuffle_partitions

_SLICE = "_slice"
_LANE = "_lane"


class MergeableAggregate(NamedTuple):
    """An aggregate that can be reapplied to its partial results, and a function to merge two."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, add)
MAX = MergeableAggregate(F.max, F.greatest)


@dataclass(frozen=True)
class WindowOps:
    """Window operations for groups that fit in one task. ``order`` must be unique per group."""

    group: Sequence[str]
    order: Sequence[str]

    def lag(
        self, rows: DataFrame, output_col: str, value: Column, step: int = 1
    ) -> DataFrame:
        """Add the non-null ``value`` of the previous row, or of the next row with ``step=-1``."""
        return rows.withColumn(output_col, F.lag(value, step).over(self._window()))

    def running(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        agg: MergeableAggregate = SUM,
    ) -> DataFrame:
        """Add the running aggregate of ``value`` up to and including the current row."""
        return rows.withColumn(
            output_col, agg.aggregate(value).over(_cumulative_frame(self._window(), 0))
        )

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.group, *partition_cols).orderBy(*self.order)


class SlicedWindowOps(WindowOps):
    """Window operations for groups of any size, including a whole table as one group.

    Range partitioning splits the rows into even slices, which are processed independently. Only
    the boundary rows then share a window partition (null ``_LANE``), to propagate results
    across slices.
    """

    def lag(
        self, rows: DataFrame, output_col: str, value: Column, step: int = 1
    ) -> DataFrame:
        slice_window = self._window(_SLICE)
        interior_slice_id = F.when(
            F.lag(_SLICE).over(slice_window).isNotNull(),
            F.lead(_SLICE).over(slice_window),
        )
        return (
            self._sliced(rows)
            .withColumns(
                {
                    output_col: F.lag(value, step).over(slice_window),
                    _LANE: interior_slice_id,
                }
            )
            .transform(_repartition_by_slice, _LANE)
            .withColumn(
                output_col,
                F.coalesce(output_col, F.lag(value, step).over(self._window(_LANE))),
            )
            .drop(_SLICE, _LANE)
        )

    def running(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        agg: MergeableAggregate = SUM,
    ) -> DataFrame:
        slice_window = self._window(_SLICE)
        local_total = F.col(output_col)
        carry_over = F.col("_carried")
        slice_total = F.when(F.isnull(_LANE), local_total)
        preceding_total = agg.aggregate(slice_total).over(
            _cumulative_frame(self._window(_LANE), -1)
        )
        full_slice_window = Window.partitionBy(*self.group, _SLICE)
        return (
            self._sliced(rows)
            .withColumn(
                output_col,
                agg.aggregate(value).over(_cumulative_frame(slice_window, 0)),
            )
            .withColumn(_LANE, F.lead(_SLICE).over(slice_window))
            .transform(_repartition_by_slice, _LANE)
            .withColumn("_carried", preceding_total)
            .transform(_repartition_by_slice, _SLICE)
            .withColumn(
                "_carried",
                F.max(F.when(F.isnull(_LANE), carry_over)).over(full_slice_window),
            )
            .withColumn(
                output_col,
                F.coalesce(agg.merge(carry_over, local_total), carry_over, local_total),
            )
            .drop(_SLICE, _LANE, "_carried")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        range_partitioned = rows.repartitionByRange(*self.group, *self.order)
        return _repartition_by_slice(
            range_partitioned.withColumn(_SLICE, F.spark_partition_id()), _SLICE
        )


def _repartition_by_slice(rows: DataFrame, number: str) -> DataFrame:
    """Repartition by slice ID, since slices could collide under a window's hash partitioning."""
    return rows.repartitionById(get_shuffle_partitions(rows), number)


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def apply_to_ordered_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[DataFrame, WindowOps], DataFrame],
) -> DataFrame:
    """Apply ``func`` to all groups, with sliced windows for hot keys and plain ones otherwise."""
    hot_keys = find_oversized_keys(rows, group_by, [*group_by, *order_by])
    if hot_keys is None:
        return func(rows, WindowOps(group_by, order_by))
    non_skewed = func(hot_keys.without(rows), WindowOps(group_by, order_by))
    return non_skewed.unionByName(
        func(hot_keys.only(rows), SlicedWindowOps(group_by, order_by))
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    before the shuffle, so each map task emits at most ``limit`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

"""Skew-resistant running totals and lag/lead lookups over a series.

A window partitioned by sensor sorts each sensor's entire history in one task, and one sensor can account for a
third of the table. A skewed series is split into slices, and the window is evaluated within each. The same window
then runs over one summary row per slice, and joining that back gives the same result as an unsliced window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depotwatch.functions.clock import MINUTE, bucket, shift
from depotwatch.operators.skew import (
    repartition_and_aggregate,
    repartition_for_size,
    apply_by_group_size,
)

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be evaluated per slice and then merged.

    Attributes:
        over: Applies the function to a value over an ordered window.
        summarize: Aggregates a value, given the ordering column, into the slice summary used by other slices.
        merge: Combines a row's within-slice result with the cross-slice result.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, str], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column | str) -> SliceableWindowFunction:
    """Return the previous row's value (lag). ``value`` must never be null."""
    return SliceableWindowFunction(
        value, lambda value, window: F.lag(value).over(window), F.max_by
    )


def following(value: Column | str) -> SliceableWindowFunction:
    """Return the next row's value (lead). ``value`` must never be null."""
    return SliceableWindowFunction(
        value, lambda value, window: F.lead(value).over(window), F.min_by
    )


def last_known(value: Column | str) -> SliceableWindowFunction:
    """Return the last non-null value before the current row."""
    return SliceableWindowFunction(
        value,
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda value, order_col: F.max_by(
            value, F.when(F.isnotnull(value), F.col(order_col))
        ),
    )


def sum_before(value: Column | str) -> SliceableWindowFunction:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return SliceableWindowFunction(
        value,
        lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda value, _: F.sum(value),
        lambda within_slice, cross_slice: within_slice + cross_slice,
    )


def max_before(value: Column | str) -> SliceableWindowFunction:
    """Return the maximum over all preceding rows."""
    return SliceableWindowFunction(
        value,
        lambda value, window: F.max(value).over(_preceding_rows(window)),
        lambda value, _: F.max(value),
        F.greatest,
    )


def total(value: Column | str) -> SliceableWindowFunction:
    """Return the sum over the entire series."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return SliceableWindowFunction(
        value,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda value, _: F.sum(value),
        lambda _, cross_slice: cross_slice,
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by the ``order`` column. None of these columns may be null.

    ``slice`` splits each series and must be non-decreasing in ``order``; without it, series are not split. Aggregate
    to one row per key and ``order`` value first, so that a slice's width bounds its row count despite duplicates.
    ``size``, the estimated row count if known, determines how many partitions the slices are spread across.
    """

    keys: Sequence[str]
    order: str
    slice: Column | None = None
    size: int = 0

    def within(self, *keys: str) -> "Timeline":
        """Return a timeline with the same ordering, additionally partitioned by ``keys``."""
        return replace(self, keys=[*self.keys, *keys])

    def combine(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate by key and ``order`` value. Each aggregate must be a sum, min or max aliased to its input column."""
        return repartition_and_aggregate(
            df, [*self.keys, self.order], agg_exprs, self.size
        )

    def greatest(self, df: DataFrame, value_col: str) -> DataFrame:
        """Deduplicate to one row per key and ``order`` value, keeping the maximum ``value_col``."""
        if self.slice is not None:
            return self.combine(
                df.select(*self.keys, self.order, value_col),
                F.max(value_col).alias(value_col),
            )
        # An unsliced series has to be sorted anyway, so checking the next row is cheaper than aggregating.
        next_order = F.lead(self.order).over(
            Window.partitionBy(*self.keys).orderBy(self.order, value_col)
        )
        flagged_df = df.select(
            *self.keys,
            self.order,
            value_col,
            next_order.eqNullSafe(F.col(self.order)).alias("_outdone"),
        )
        return flagged_df.filter(~F.col("_outdone")).drop("_outdone")

    def scan(self, df: DataFrame, **window_funcs: SliceableWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword."""
        if self.slice is None:
            return self._scan_within(df, self.keys, window_funcs)
        # If the slice were nullable, Spark would add a null filter to one side of the join and compute ``df`` twice.
        slice_keys = [*self.keys, _SLICE_COLUMN]
        sliced_df = df.withColumn(_SLICE_COLUMN, F.coalesce(self.slice, F.lit(0)))
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cross_slice_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(
                *(
                    func.summarize(func.value, self.order).alias(name)
                    for name, func in window_funcs.items()
                )
            )
            .select(
                *slice_keys,
                *(
                    func.over(name, slice_window).alias(f"_far_{name}")
                    for name, func in window_funcs.items()
                ),
            )
        )
        merged_cols = [
            func.merge(F.col(name), F.col(f"_far_{name}")).alias(name)
            for name, func in window_funcs.items()
        ]
        within_slice_df = self._scan_within(
            repartition_for_size(sliced_df, slice_keys, self.size),
            slice_keys,
            window_funcs,
        )
        return within_slice_df.join(cross_slice_df, slice_keys).select(
            *df.columns, *merged_cols
        )

    def trailing_sums(
        self, df: DataFrame, lookback_micros: int, **values: Column
    ) -> DataFrame:
        """Add each value's rolling sum over preceding rows within ``lookback_micros``. ``order`` must be a timestamp.

        Both code paths use cumulative integer sums, because Spark re-aggregates a sliding frame for every row.
        """
        epoch_micros = F.unix_micros(self.order)
        if self.slice is None:
            window = Window.partitionBy(*self.keys).orderBy(epoch_micros)

            def sum_up_to(value: Column, offset: int) -> Column:
                return F.coalesce(
                    F.sum(value).over(
                        window.rangeBetween(Window.unboundedPreceding, offset)
                    ),
                    F.lit(0),
                )

            return df.withColumns(
                {
                    name: sum_up_to(expr, -1) - sum_up_to(expr, -lookback_micros - 1)
                    for name, expr in values.items()
                }
            )

        # The lookback covers many slices, so each row is added at its own timestamp and subtracted when it expires.
        is_expiry = F.col("_leaves")
        deltas_df = (
            df.withColumn("_leaves", F.explode(F.lit([0, 1]))).withColumn(
                self.order,
                shift(self.order, is_expiry * F.lit(lookback_micros).cast("long")),
            )
            # Expiries sort last within a timestamp, so a row exactly ``lookback_micros`` old is still included.
            .withColumn("_turn", 2 * epoch_micros + is_expiry)
        )
        running_sums = {
            name: sum_before((1 - 2 * is_expiry) * value)
            for name, value in values.items()
        }
        delta_timeline = replace(self, order="_turn", size=2 * self.size)
        return (
            delta_timeline.scan(deltas_df, **running_sums)
            .filter(is_expiry == 0)
            .drop("_leaves", "_turn")
        )

    def _scan_within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        window_funcs: dict[str, SliceableWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(self.order)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    time: str = "event_time",
) -> DataFrame:
    """Apply ``transform(df, timeline)`` to every series of ``keys``, slicing by minute those too large for one task."""
    return apply_by_group_size(
        df,
        keys,
        ordinary=lambda unskewed_df: transform(unskewed_df, Timeline(keys, time)),
        crowded=lambda skewed_df, row_count: transform(
            skewed_df, Timeline(keys, time, bucket(time, MINUTE), row_count)
        ),
    )

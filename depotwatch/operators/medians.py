"""Exact grouped medians and percentiles of integers, for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module counts the values
instead, and finds the median from cumulative counts over a ``Timeline`` ordered by value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.functions.integers import floor_div
from depotwatch.operators.skew import max_group_rows, apply_by_group_size
from depotwatch.operators.timeline import Timeline, sum_before, total
from depotwatch.scratch import materialize

# Maps a group's size to a zero-based rank within the group.
Rank = Callable[[Column], Column]


def _with_unit_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.dropna(subset=value_col).select(
        *keys, F.col(value_col).alias("value"), F.lit(1).alias("equal")
    )


def _count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count low-cardinality values per group. ``df`` is read only once, and only the counts are shuffled."""
    return materialize(_sum_value_counts(_with_unit_counts(df, keys, value_col), keys))


def _sum_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*keys, "value").agg(F.sum("equal").alias("equal"))


def _order_statistics(
    counts_df: DataFrame, keys: Sequence[str], **ranks: Rank
) -> DataFrame:
    """Return each group's ``size`` and its value at each of ``ranks``. ``equal`` is the count of a row's ``value``."""
    count_below = F.col("below")
    group_size = F.col("size")
    rank_aggs = [
        F.max(
            F.when(
                rank(group_size).between(count_below, count_below + F.col("equal") - 1),
                F.col("value"),
            )
        ).alias(name)
        for name, rank in ranks.items()
    ]

    def select_ranked_values(df: DataFrame, timeline: Timeline) -> DataFrame:
        cumulative_df = timeline.scan(
            df, below=sum_before("equal"), size=total("equal")
        )
        return cumulative_df.groupBy(*keys).agg(
            F.max(group_size).alias("size"), *rank_aggs
        )

    value_bucket = floor_div(F.col("value").cast("long"), max_group_rows(counts_df))
    return apply_by_group_size(
        counts_df,
        keys,
        # An unsliced group is sorted anyway and the order of ties is irrelevant, so it needs no pre-aggregation.
        ordinary=lambda df: select_ranked_values(df, Timeline(keys, "value")),
        crowded=lambda df, row_count: select_ranked_values(
            _sum_value_counts(df, keys),
            Timeline(keys, "value", value_bucket, row_count),
        ),
    )


def _median_rank(offset: int) -> Rank:
    return lambda group_size: floor_div(group_size + offset, 2)


def _nearest_rank(percentile: int) -> Rank:
    return lambda group_size: floor_div(group_size * percentile - 1, 100)


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and its nearest-rank percentiles, in columns named ``p<percentile>``."""
    ranks = {f"p{percentile}": _nearest_rank(percentile) for percentile in percentiles}
    return _order_statistics(_count_values(df, keys, value_col), keys, **ranks)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``size`` and its ``lower`` and ``upper`` median. Intended for mostly distinct values."""
    return _order_statistics(
        _with_unit_counts(df, keys, value_col),
        keys,
        lower=_median_rank(-1),
        upper=_median_rank(0),
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and ``median``. For an even count, the two middle values are averaged."""
    bounds_df = _order_statistics(
        _count_values(df, keys, value_col),
        keys,
        lower=_median_rank(-1),
        upper=_median_rank(0),
    )
    return bounds_df.select(
        *keys,
        "size",
        ((F.col("lower").cast("long") + F.col("upper")) / 2).alias("median"),
    )


def with_peer_median(df: DataFrame, keys: Sequence[str], median_col: str) -> DataFrame:
    """Add ``peers``, the number of other rows in the group, and ``peer_median``, their median of ``median_col``.

    The column must hold multiples of 0.5, as returned by ``compute_medians``. Excluding a row shifts the median by
    at most one rank, so four order statistics per group cover all its rows and no pairwise self-join is needed.
    """
    df = df.withColumn("_twice", (2 * F.col(median_col)).cast("long"))
    ranks = {
        "_lower": _median_rank(-2),
        "_above_lower": _median_rank(0),
        "_upper": _median_rank(-1),
        "_above_upper": _median_rank(1),
    }
    stats_df = _order_statistics(
        _with_unit_counts(df, keys, "_twice"), keys, **ranks
    ).withColumnRenamed("size", "_size")
    lower, upper = (
        F.when(F.col("_twice") > F.col(f"_{side}"), F.col(f"_{side}")).otherwise(
            F.col(f"_above_{side}")
        )
        for side in ("lower", "upper")
    )
    return df.join(stats_df, list(keys)).select(
        *df.drop("_twice").columns,
        (F.col("_size") - 1).alias("peers"),
        ((lower + upper) / 4).alias("peer_median"),
    )

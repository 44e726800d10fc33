"""Sigma clipping: remove outliers and recompute the statistics until no outliers remain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.functions.moments import Moments, square, to_wide_decimal
from depotwatch.operators.readings import union_all
from depotwatch.operators.skew import max_group_rows
from depotwatch.scratch import Scratch

_MAX_VALUES_IN_ROW = 10_000


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: int
) -> DataFrame:
    """Clip integers per group; return ``kept`` and ``removed`` counts and the inliers' ``mean`` and ``deviation``.

    Each group is aggregated to a histogram of distinct values. A typical sensor has a few dozen, which are clipped to
    convergence within one row. Groups too large for a row are clipped iteratively with joins until they converge
    or become small enough.
    """
    keys = list(keys)
    scratch = Scratch(df.sparkSession)
    is_large = F.col("values") > min(_MAX_VALUES_IN_ROW, max_group_rows(df))
    counts = scratch.save(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    moments = Moments(F.col("kept"), F.col("total"), F.col("squares"))

    results = []
    while not (
        large_groups := _aggregate_moments(counts, keys).filter(is_large)
    ).isEmpty():
        results.append(
            _clip_in_row(counts.join(large_groups, keys, "left_anti"), keys, sigmas)
        )
        inliers = counts.join(large_groups, keys).filter(
            ~moments.is_outlier(F.col("value"), sigmas)
        )
        counts = scratch.save(inliers.select(*counts.columns))
        converged = scratch.save(
            _aggregate_moments(counts, keys)
            .join(large_groups, [*keys, "values"], "left_semi")
            .drop("values")
        )
        results.append(converged)
        counts = counts.join(converged, keys, "left_anti")
    results.append(_clip_in_row(counts, keys, sigmas))

    return (
        union_all(results)
        .join(group_sizes, keys)
        .select(
            *keys,
            "kept",
            (F.col("size") - F.col("kept")).alias("removed"),
            moments.mean().alias("mean"),
            moments.deviation().alias("deviation"),
        )
    )


def _moment_terms(value: Column, frequency: Column) -> dict[str, Column]:
    return {
        "kept": frequency,
        "total": to_wide_decimal(value) * frequency,
        "squares": square(value) * frequency,
    }


def _aggregate_moments(counts: DataFrame, keys: list[str]) -> DataFrame:
    sums = [
        F.sum(term).alias(name)
        for name, term in _moment_terms(F.col("value"), F.col("copies")).items()
    ]
    return counts.groupBy(*keys).agg(F.count("*").alias("values"), *sums)


def _clip_in_row(counts: DataFrame, keys: list[str], sigmas: int) -> DataFrame:
    terms = _moment_terms(F.col("value"), F.col("copies"))

    def build_state(bins: Column, prev_num_bins: Column) -> Column:
        zero = F.struct(
            *(
                term.alias(name)
                for name, term in _moment_terms(F.lit(0), F.lit(0).cast("long")).items()
            )
        )
        sums = F.aggregate(
            bins,
            zero,
            lambda acc, x: F.struct(*((acc[n] + x[n]).alias(n) for n in terms)),
        )
        return F.struct(
            bins.alias("bins"),
            sums.alias("sums"),
            (F.size(bins) == prev_num_bins).alias("done"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        moments = Moments(
            state["sums"]["kept"], state["sums"]["total"], state["sums"]["squares"]
        )
        inliers = F.filter(
            state["bins"], lambda x: ~moments.is_outlier(x["value"], sigmas)
        )
        return F.when(state["done"], state).otherwise(
            build_state(inliers, F.size(state["bins"]))
        )

    # Every iteration but the last removes at least one bin, so one iteration per bin is always enough.
    clipped = F.aggregate("bins", build_state(F.col("bins"), F.lit(0)), clip_once)
    bin_struct = F.struct("value", *(term.alias(name) for name, term in terms.items()))
    histograms = counts.groupBy(*keys).agg(F.collect_list(bin_struct).alias("bins"))
    return histograms.select(*keys, F.inline(F.array(clipped["sums"])))

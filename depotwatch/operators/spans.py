"""Aggregate events over many overlapping time spans using a segment tree.

A range join costs O(spans * events) in a busy warehouse. Instead, each event is read once and assigned to the
segment between two adjacent span boundaries. Segments are aggregated into aligned runs (tree nodes) of length
1, 2, 4, ... and each span is covered by at most two runs of each length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotwatch.functions.clock import MAX_TIMESTAMP_MICROS, timestamp_literal
from depotwatch.functions.integers import bit_length, shift_right
from depotwatch.operators.skew import (
    repartition_and_aggregate,
    repartition_for_size,
    repartition_and_join,
)
from depotwatch.operators.timeline import Timeline, apply_per_series, sum_before
from depotwatch.scratch import materialize

# Each span contributes at most two segments, and each segment about two runs.
_SEGMENTS_PER_SPAN, _RUNS_PER_SPAN = 2, 4
_BLOCK_BITS = 10


def aggregate_spans(
    spans_df: DataFrame,
    events_df: DataFrame,
    key: str,
    span_id_col: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    minima: Sequence[str] = (),
    terms: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the ``sums``, ``maxima`` and ``minima`` per ``span_id_col``, over same-key events within the span.

    A span covers ``[span_start, span_end)`` and is open-ended if ``span_end`` is null. Spans that have a null key
    or start, or don't end after they start, are dropped. Spans without events get null aggregates.

    Each aggregate names an event column or a derived column in ``terms``. Derived columns are evaluated only
    after the events are sorted, which keeps the sorted rows narrow.
    """
    agg_specs = (F.sum, sums), (F.max, maxima), (F.min, minima)
    agg_exprs = [
        agg_func(name).alias(name) for agg_func, names in agg_specs for name in names
    ]
    spans_df = _filter_valid_spans(spans_df, key)
    events_df = events_df.dropna(subset=[key, "event_time"])
    span_count = spans_df.count()
    run_keys = [key, "level", "run"]
    segments_df = materialize(
        _aggregate_segments(
            spans_df, events_df, key, terms or {}, agg_exprs, span_count
        )
    )

    for boundary_col, index_col in (("span_start", "first"), ("span_end", "stop")):
        segment_index_df = segments_df.select(
            key,
            F.col("starts_at").alias(boundary_col),
            F.col("segment").alias(index_col),
        )
        spans_df = repartition_and_join(
            spans_df,
            segment_index_df,
            [key, boundary_col],
            (1 + _SEGMENTS_PER_SPAN) * span_count,
        )
    span_runs_df = (
        spans_df.withColumn("level", _explode_levels(F.col("stop") - F.col("first")))
        .withColumn(
            "run",
            F.explode(_covering_runs(F.col("first"), F.col("stop"), F.col("level"))),
        )
        .filter(F.col("run").isNotNull())
    )
    # A task holds its runs in memory twice: once for the aggregation and once for the join.
    rows_in_memory = 2 * _RUNS_PER_SPAN * span_count
    joined_df = repartition_and_join(
        span_runs_df.select(span_id_col, *run_keys),
        _aggregate_runs(segments_df, key, agg_exprs, rows_in_memory),
        run_keys,
        rows_in_memory,
    )
    return (
        repartition_for_size(joined_df, [span_id_col], rows_in_memory)
        .groupBy(span_id_col)
        .agg(*agg_exprs)
    )


def count_overlapping(
    periods_df: DataFrame,
    spans_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of same-key spans overlapping the period ``[start_col, end_col]``.

    The count is the spans started by the period's end minus those ended by its start, which avoids a range join.
    ``periods_df`` is read more than once and must have no null keys or timestamps.
    """
    boundaries = F.posexplode(F.array("span_start", "span_end")).alias(
        "is_end", "event_time"
    )
    query_times_df = periods_df.select(
        key, F.explode(F.array(start_col, end_col)).alias("event_time")
    )
    endpoints_df = (
        _filter_valid_spans(spans_df, key)
        .select(key, boundaries)
        .unionByName(query_times_df, allowMissingColumns=True)
    )

    def compute_cumulative_counts(df: DataFrame, timeline: Timeline) -> DataFrame:
        deltas_df = df.selectExpr(
            key,
            "event_time",
            "int(is_end <=> 0) AS begun",
            "int(is_end <=> 1) AS ended",
        )
        per_timestamp_df = timeline.combine(
            deltas_df, F.sum("begun").alias("begun"), F.sum("ended").alias("ended")
        )
        prefix_sums_df = timeline.scan(
            per_timestamp_df,
            begun_before=sum_before("begun"),
            ended_before=sum_before("ended"),
        )
        return prefix_sums_df.selectExpr(
            key,
            "event_time",
            "begun_before + begun AS begun",
            "ended_before + ended AS ended",
        )

    cumulative_df = materialize(
        apply_per_series(endpoints_df, [key], compute_cumulative_counts)
    )
    result_df = periods_df
    for time_col, count_col in ((end_col, "begun"), (start_col, "ended")):
        result_df = result_df.join(
            cumulative_df.select(key, F.col("event_time").alias(time_col), count_col),
            [key, time_col],
        )
    return result_df.select(
        *periods_df.columns, (F.col("begun") - F.col("ended")).alias(output_col)
    )


def _filter_valid_spans(spans_df: DataFrame, key: str) -> DataFrame:
    spans_df = spans_df.withColumn(
        "span_end", F.coalesce("span_end", timestamp_literal(MAX_TIMESTAMP_MICROS))
    )
    return spans_df.filter(
        F.col(key).isNotNull() & (F.col("span_start") < F.col("span_end"))
    )


def _aggregate_segments(
    spans_df: DataFrame,
    events_df: DataFrame,
    key: str,
    terms: Mapping[str, Column],
    agg_exprs: Sequence[Column],
    span_count: int,
) -> DataFrame:
    """Aggregate events between adjacent span boundaries. Segments are numbered by the key's running boundary count."""
    segment_aggs = [F.min("event_time").alias("event_time"), *agg_exprs]
    derived_cols = {
        name: F.when(F.col("cuts") == 0, expr) for name, expr in terms.items()
    }

    def build_segments(df: DataFrame, timeline: Timeline) -> DataFrame:
        if timeline.slice is None:
            # The range frame includes all rows with the same timestamp, so an unsliced series needs no hash aggregation.
            boundary_count = F.sum("cuts").over(
                Window.partitionBy(key).orderBy("event_time")
            )
            assigned_df = df.withColumn("segment", boundary_count).withColumns(
                derived_cols
            )
        else:
            per_timestamp_df = timeline.combine(
                df.withColumns(derived_cols), F.sum("cuts").alias("cuts"), *agg_exprs
            )
            prefix_sums_df = timeline.scan(
                per_timestamp_df, earlier_cuts=sum_before("cuts")
            )
            assigned_df = prefix_sums_df.withColumn(
                "segment", F.col("earlier_cuts") + F.col("cuts")
            )
        max_segments = min(timeline.size, _SEGMENTS_PER_SPAN * span_count)
        segments_df = repartition_and_aggregate(
            assigned_df.filter(F.col("segment") > 0),
            [key, "segment"],
            segment_aggs,
            max_segments,
        )
        return segments_df.withColumnRenamed("event_time", "starts_at")

    boundaries_df = spans_df.select(
        key,
        F.explode(F.array("span_start", "span_end")).alias("event_time"),
        F.lit(1).alias("cuts"),
    )
    return apply_per_series(
        events_df.withColumn("cuts", F.lit(0)).unionByName(
            boundaries_df, allowMissingColumns=True
        ),
        [key],
        build_segments,
    )


def _aggregate_runs(
    segments_df: DataFrame, key: str, agg_exprs: Sequence[Column], row_count: int
) -> DataFrame:
    """Aggregate segments into runs. Segments are pre-aggregated by block so that no task receives an entire long run."""
    blocks_df = repartition_for_size(
        segments_df.withColumn("block", F.shiftright("segment", _BLOCK_BITS)),
        [key, "block"],
        row_count,
    )
    partial_aggs_df = (
        blocks_df.withColumn("level", _explode_levels(F.col("segment")))
        .groupBy(
            key,
            "block",
            "level",
            shift_right(F.col("segment"), F.col("level")).alias("run"),
        )
        .agg(*agg_exprs)
    )
    return (
        repartition_for_size(partial_aggs_df, [key, "level", "run"], row_count)
        .groupBy(key, "level", "run")
        .agg(*agg_exprs)
    )


def _explode_levels(length: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), bit_length(length) - 1))


def _covering_runs(start: Column, stop: Column, level: Column) -> Column:
    """Return the runs at ``level`` that are contained in ``[start, stop)`` but whose parent run is not."""
    low = shift_right(start - 1, level) + 1
    high = shift_right(stop, level)
    return F.array(
        F.when((low < high) & (low % 2 == 1), low),
        F.when((low < high) & (high % 2 == 1), high - 1),
    )

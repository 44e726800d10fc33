"""Sessionization and gap detection for events.

Events in a time bucket as wide as the maximum gap cannot be further apart than that gap. Each bucket is therefore
pre-aggregated to one row, so a key's window holds one row per bucket regardless of the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotwatch.functions.clock import bucket, elapsed_micros


def _aggregate_periods(
    events_df: DataFrame, keys: Sequence[str], max_gap_micros: int, *agg_exprs: Column
) -> DataFrame:
    return events_df.groupBy(
        *keys, bucket("event_time", max(max_gap_micros, 1)).alias("period")
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        *agg_exprs
    )


def sessionize(
    events_df: DataFrame,
    keys: Sequence[str],
    max_gap_micros: int,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session, with ``started_at``, ``ended_at`` and its ``sums`` and ``maxima``.

    An event more than ``max_gap_micros`` after the previous one starts a new session.
    """
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    ]
    window = Window.partitionBy(*keys).orderBy("period")
    return (
        _aggregate_periods(events_df, keys, max_gap_micros, *agg_exprs)
        .withColumn(
            "opens",
            elapsed_micros(F.lag("ended_at").over(window), "started_at")
            > max_gap_micros,
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *agg_exprs
        )
        .drop("session")
    )


def find_gaps(
    events_df: DataFrame, keys: Sequence[str], max_gap_micros: int
) -> DataFrame:
    """Return one row per gap longer than ``max_gap_micros``, from ``last_seen`` to ``resumed_at``.

    Each key also gets an open-ended row, with a null ``resumed_at``, after its last event.
    """
    resumed_at = F.lead("started_at").over(Window.partitionBy(*keys).orderBy("period"))
    return (
        _aggregate_periods(events_df, keys, max_gap_micros)
        .select(
            *keys, F.col("ended_at").alias("last_seen"), resumed_at.alias("resumed_at")
        )
        .filter(
            F.col("resumed_at").isNull()
            | (elapsed_micros("last_seen", "resumed_at") > max_gap_micros)
        )
    )

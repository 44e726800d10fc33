"""Shared helpers for reading tables, which have ``warehouse_id``, ``metric``, ``reading`` and ``event_time``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.operators.skew import repartition_and_aggregate
from depotwatch.operators.timeline import Timeline

# Key columns that identify a sensor. Ids are compared exactly: case, padding and Unicode form all matter.
SERIES_KEYS = ["warehouse_id", "metric"]
# The range a working sensor can report. Values outside it, such as -127 and 32767, are sensor errors.
PLAUSIBLE_RANGE = (0, 120)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def filter_keyed_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``warehouse_id`` and ``event_time``. The value may be null."""
    return readings_df.filter(
        F.col("warehouse_id").isNotNull() & F.col("event_time").isNotNull()
    )


def filter_complete_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``warehouse_id``, ``event_time`` and value."""
    return filter_keyed_readings(readings_df).filter(F.col("reading").isNotNull())


def is_plausible() -> Column:
    return F.col("reading").between(*PLAUSIBLE_RANGE)


def filter_plausible_readings(readings_df: DataFrame) -> DataFrame:
    """Keep complete readings whose value is within ``PLAUSIBLE_RANGE``."""
    return filter_keyed_readings(readings_df).filter(is_plausible())


def points(readings_df: DataFrame, row_count: int = 0) -> DataFrame:
    """Deduplicate to one row per sensor and timestamp. The maximum value is kept, so a resend never hides an alert.

    ``row_count``, the estimated number of readings if known, determines the partition count.
    """
    dedup_keys = [*SERIES_KEYS, "event_time"]
    complete_df = filter_complete_readings(readings_df).select(*dedup_keys, "reading")
    return repartition_and_aggregate(
        complete_df, dedup_keys, [F.max("reading").alias("reading")], row_count
    )


def get_points_for_timeline(timeline: Timeline, readings_df: DataFrame) -> DataFrame:
    """Deduplicate like ``points``, using the strategy best suited to a subsequent ``timeline`` scan."""
    return timeline.greatest(filter_complete_readings(readings_df), "reading")

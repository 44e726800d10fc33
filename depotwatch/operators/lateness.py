"""Set event-time watermarks on streams and reconstruct them from historical data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.config import Rules
from depotwatch.functions.clock import (
    MILLISECOND,
    bucket,
    timestamp_literal,
    to_micros,
    truncate,
)
from depotwatch.functions.integers import floor_div
from depotwatch.functions.status import is_from_sensor
from depotwatch.operators.timeline import Timeline, max_before

_SLOTS_PER_SLICE = 10_000


def with_watermark(
    df: DataFrame,
    time_col: str,
    allowed_lateness: timedelta,
    watermark_col: str = "clock",
) -> DataFrame:
    """Add ``watermark_col``, a copy of ``time_col`` with a watermark that trails its maximum by ``allowed_lateness``.

    Spark initializes the watermark to the Unix epoch and drops rows at or before it, even in the first
    batch. Sensors whose clocks have reset send such timestamps, so the copy is clamped to just after the epoch.
    """
    clamped_time = F.greatest(time_col, timestamp_literal(1))
    return df.withColumn(watermark_col, clamped_time).withWatermark(
        watermark_col, f"{to_micros(allowed_lateness)} microseconds"
    )


def with_arrival_capped_watermark(
    df: DataFrame, event_time: Column, arrival_time: Column, allowed_lateness: timedelta
) -> DataFrame:
    """Like ``with_watermark``, but cap the time that advances the watermark at each row's ``arrival_time``.

    This stops a fast sensor clock from making other rows late. Spark identifies a watermarked column by its metadata,
    so the metadata is copied from the capped time that advances the watermark to the event time that it applies to.
    """
    watermarked = with_watermark(
        df.withColumn("credible", F.least(event_time, arrival_time)),
        "credible",
        allowed_lateness,
        "credible",
    )
    clamped_time = F.greatest(event_time, timestamp_literal(1)).alias(
        "clock", metadata=watermarked.schema["credible"].metadata
    )
    return watermarked.select(*df.columns, clamped_time)


def arrival_slot(rules: Rules) -> Column:
    """Return a reading's micro-batch index, assuming one batch per ``report_interval`` since the Unix epoch."""
    return bucket("ingest_time", to_micros(rules.report_interval)).alias("slot")


def slot_timeline() -> Timeline:
    """Return the timeline for a table with one row per ``slot``."""
    return Timeline([], "slot", floor_div(F.col("slot"), _SLOTS_PER_SLICE))


def compute_slot_frontiers(readings: DataFrame, rules: Rules) -> DataFrame:
    """Compute the ``frontier`` of each ``slot``: the slower topic's maximum event time over all earlier slots.

    A batch's watermark is its frontier minus the allowed lateness. Like Spark's watermark, it has millisecond
    precision. It is null until both topics have delivered data.
    """
    max_event_times = readings.groupBy("slot").agg(
        F.max(F.when(is_from_sensor(rules.temperature), F.col("event_time"))).alias(
            "temperature"
        ),
        F.max(F.when(is_from_sensor(rules.humidity), F.col("event_time"))).alias(
            "humidity"
        ),
    )
    running_max = slot_timeline().scan(
        max_event_times,
        temperature_time=max_before("temperature"),
        humidity_time=max_before("humidity"),
    )
    both_started = (
        F.col("temperature_time").isNotNull() & F.col("humidity_time").isNotNull()
    )
    frontier = truncate(F.least("temperature_time", "humidity_time"), MILLISECOND)
    return running_max.select("slot", F.when(both_started, frontier).alias("frontier"))

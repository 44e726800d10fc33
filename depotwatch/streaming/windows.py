"""Streaming aggregations over event-time windows. Reader output includes windows that are still open.

The watermark is capped at the broker's ingest time, so a sensor whose clock runs ahead cannot close windows early.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    DAY,
    MIN_TIMESTAMP_MICROS,
    bucket_start,
    to_micros,
    shift,
)
from depotwatch.functions.integers import buckets_between
from depotwatch.functions.status import is_from_sensor, is_high, sensor_reading
from depotwatch.operators.lateness import with_arrival_capped_watermark
from depotwatch.operators.readings import SERIES_KEYS, filter_complete_readings
from depotwatch.streaming.run import Reader, StreamRun, run_recorded

# State store fields are named after their aggregate functions, so the session aggregation can use each only once.
_SESSION_FIELDS = {
    "min": "started_at",
    "max": "last_alert_at",
    "count": "temperature_alerts",
    "sum": "humidity_alerts",
}


def _aggregate_windows(
    run: StreamRun, start_col: str, length: timedelta, slide: timedelta, **aggs: Column
) -> DataFrame:
    """Compute ``readings``, ``alerts`` and ``aggs`` per sensor and epoch-aligned window."""
    if not timedelta(0) < slide <= length:
        raise ValueError("slide must be positive and at most the window's length")
    event_micros = F.unix_micros("event_time")
    step = to_micros(slide)
    windowed_df = (
        filter_complete_readings(run.readings())
        .withColumn(
            start_col,
            F.explode(
                buckets_between(
                    event_micros - to_micros(length) + step, event_micros, step
                )
            ),
        )
        .withColumn(start_col, bucket_start(F.col(start_col), step))
    )
    aggs = {"readings": F.count("*"), "alerts": F.count_if(is_high(run.rules)), **aggs}
    return (
        with_arrival_capped_watermark(
            windowed_df,
            F.col(start_col),
            F.col("ingest_time"),
            length + run.rules.lateness,
        )
        .groupBy(*SERIES_KEYS, start_col, "clock")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .drop("clock")
    )


def watch_minute_stats(run: StreamRun) -> Reader:
    """Maintain the reading count, alert count, min, max and mean per sensor and minute."""
    minute = timedelta(minutes=1)
    value = F.col("reading")
    stats_df = _aggregate_windows(
        run,
        "minute_start",
        minute,
        minute,
        lowest=F.min(value),
        highest=F.max(value),
        mean_reading=F.avg(value),
    )
    return run.update("minute_stats", stats_df, [*SERIES_KEYS, "minute_start"])


def watch_sustained_alerts(
    run: StreamRun,
    length: timedelta = timedelta(seconds=60),
    slide: timedelta = timedelta(seconds=20),
    min_readings: int = 5,
    min_share: Fraction = Fraction(4, 5),
) -> Reader:
    """Alert on sliding windows with at least ``min_readings`` readings, of which at least ``min_share`` are high.

    Later readings can retract an alert, so every window with enough alerts to have possibly qualified is logged.
    The ``sustained`` column indicates whether it currently qualifies.
    """
    n_readings = F.col("readings")
    scaled_alerts = F.col("alerts") * min_share.denominator
    windows_df = (
        _aggregate_windows(run, "window_start", length, slide, peak=F.max("reading"))
        .filter(scaled_alerts >= min_readings * min_share.numerator)
        .withColumn(
            "sustained",
            (n_readings >= min_readings)
            & (scaled_alerts >= n_readings * min_share.numerator),
        )
    )
    reader = run.update("sustained_alerts", windows_df, [*SERIES_KEYS, "window_start"])
    return lambda: reader().filter("sustained").drop("sustained")


def watch_alert_sessions(
    run: StreamRun, quiet: timedelta = timedelta(seconds=60)
) -> Reader:
    """Sessionize alerts by warehouse, appending each session after an inactivity gap of ``quiet``."""
    name, rules = "alert_sessions", run.rules
    # Session windows use the watermark column itself, so shift all timestamps past the epoch by a constant offset.
    event_time, ingest_time = (
        shift(column, DAY - MIN_TIMESTAMP_MICROS)
        for column in ("event_time", "ingest_time")
    )
    sessions_df = (
        with_arrival_capped_watermark(
            filter_complete_readings(run.readings()).filter(is_high(rules)),
            event_time,
            ingest_time,
            rules.lateness,
        )
        .groupBy(
            "warehouse_id",
            F.session_window("clock", f"{to_micros(quiet)} microseconds"),
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_alert_at"),
            F.count(sensor_reading(rules.temperature)).alias("temperature_alerts"),
            F.sum(is_from_sensor(rules.humidity).cast("int")).alias("humidity_alerts"),
        )
        .drop("session_window")
    )
    read_closed_sessions = run.append(name, sessions_df)

    def read_all_sessions() -> DataFrame:
        state_df = run.saved_state(name)
        if state_df is None:
            return read_closed_sessions()
        open_sessions_df = state_df.select("value.*").withColumnsRenamed(
            _SESSION_FIELDS
        )
        if not set(sessions_df.dtypes) <= set(open_sessions_df.dtypes):
            raise RuntimeError(
                f"this Spark saves open sessions in an unknown form: {state_df.schema.simpleString()}"
            )
        return read_closed_sessions().unionByName(
            open_sessions_df.select(*sessions_df.columns)
        )

    return read_all_sessions


def minute_stats_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate each sensor's readings per minute."""
    return run_recorded(watch_minute_stats, spark, data_dir, out_dir, rules)


def sustained_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert only when most of a sensor's readings in a one-minute sliding window are high."""
    return run_recorded(watch_sustained_alerts, spark, data_dir, out_dir, rules)


def alert_session_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize alerts by warehouse with a one-minute inactivity gap."""
    return run_recorded(watch_alert_sessions, spark, data_dir, out_dir, rules)

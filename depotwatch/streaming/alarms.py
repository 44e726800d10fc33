"""Stateful per-sensor streaming alerts: hysteresis alarms, rapid rises, rate limiting and inactivity detection."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import elapsed_micros, to_micros
from depotwatch.functions.status import alarm_signal, is_high
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_complete_readings,
    filter_keyed_readings,
    filter_plausible_readings,
    points,
    get_points_for_timeline,
)
from depotwatch.operators.sessions import find_gaps
from depotwatch.operators.throttle import throttle
from depotwatch.operators.timeline import Timeline, apply_per_series, previous
from depotwatch.streaming.carry_over import SensorJob, Step
from depotwatch.streaming.run import Reader, StreamRun, run_recorded


def _retain_since_last_finalized(
    series: DataFrame, step: Step, *extra_keys: Column
) -> DataFrame:
    """Keep all points after the horizon, plus the last finalized point per sensor and ``extra_keys`` group."""
    pending_time = F.when(
        F.col("event_time") > step.after.horizon(step.rules), F.col("event_time")
    )
    return series.groupBy(*SERIES_KEYS, pending_time, *extra_keys).agg(
        F.max("event_time").alias("event_time"),
        F.max_by("reading", "event_time").alias("reading"),
    )


@dataclass(frozen=True)
class _Hysteresis(SensorJob):
    margin: int

    name = "alarms"
    findings_schema = "warehouse_id STRING, metric STRING, event_time TIMESTAMP, reading INT, transition STRING"

    def select(self, readings: DataFrame, rules: Rules) -> DataFrame:
        return filter_complete_readings(readings)

    def evaluate(self, df: DataFrame, step: Step) -> DataFrame:
        """Detect alarm state transitions.

        A point outside the margin sets the state regardless of its prior value, so only the previous such point matters.
        """

        def add_previous_state(series: DataFrame, timeline: Timeline) -> DataFrame:
            signals = get_points_for_timeline(timeline, series).withColumn(
                "is_on", alarm_signal(step.rules, self.margin)
            )
            return timeline.scan(
                signals.dropna(subset="is_on"), was_on=previous("is_on")
            )

        return (
            apply_per_series(df, self.keys, add_previous_state)
            .filter(F.col("is_on") != F.coalesce("was_on", F.lit(False)))
            .withColumn(
                "transition", F.when(F.col("is_on"), "raised").otherwise("cleared")
            )
        )

    def carry(self, df: DataFrame, findings: DataFrame, step: Step) -> DataFrame:
        """Retain the pending points, plus the last finalized point inside the margin and the last outside it."""
        return _retain_since_last_finalized(
            points(df), step, alarm_signal(step.rules, self.margin).isNull()
        )


@dataclass(frozen=True)
class _Rise(SensorJob):
    min_rise: int
    within: int

    name = "rises"
    findings_schema = "warehouse_id STRING, metric STRING, event_time TIMESTAMP, reading INT, rise INT, since TIMESTAMP"

    def select(self, readings: DataFrame, rules: Rules) -> DataFrame:
        return filter_plausible_readings(readings)

    def evaluate(self, df: DataFrame, step: Step) -> DataFrame:
        def add_previous_reading(series: DataFrame, timeline: Timeline) -> DataFrame:
            return timeline.scan(
                get_points_for_timeline(timeline, series),
                before=previous("reading"),
                since=previous("event_time"),
            )

        return (
            apply_per_series(df, self.keys, add_previous_reading)
            .withColumn("rise", F.col("reading") - F.col("before"))
            .filter(
                (F.col("rise") >= self.min_rise)
                & (elapsed_micros("since", "event_time") <= self.within)
            )
        )

    def carry(self, df: DataFrame, findings: DataFrame, step: Step) -> DataFrame:
        return _retain_since_last_finalized(points(df), step)


@dataclass(frozen=True)
class _Cooldown(SensorJob):
    wait: int

    name = "notifications"
    findings_schema = "warehouse_id STRING, metric STRING, notified_at TIMESTAMP, reading INT, suppressed BIGINT"

    def select(self, readings: DataFrame, rules: Rules) -> DataFrame:
        return filter_complete_readings(readings).filter(is_high(rules))

    def evaluate(self, df: DataFrame, step: Step) -> DataFrame:
        max_readings = df.groupBy(*self.keys, "event_time").agg(
            F.max("reading").alias("reading")
        )
        return throttle(
            max_readings, self.keys, self.wait, step.scratch
        ).withColumnRenamed("event_time", "notified_at")

    def carry(self, df: DataFrame, findings: DataFrame, step: Step) -> DataFrame:
        """Retain each sensor's points from its last finalized notification onward."""
        finalized = findings.filter(
            F.col("notified_at") <= step.after.horizon(step.rules)
        )
        last_notified = finalized.groupBy(*SERIES_KEYS).agg(
            F.max("notified_at").alias("since")
        )
        return (
            points(df)
            .join(last_notified, SERIES_KEYS, "left")
            .filter("since IS NULL OR event_time >= since")
        )


@dataclass(frozen=True)
class _Silence(SensorJob):
    patience: int

    name = "silences"
    findings_schema = (
        "warehouse_id STRING, metric STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP"
    )

    def select(self, readings: DataFrame, rules: Rules) -> DataFrame:
        return filter_keyed_readings(readings)

    def is_due(self, step: Step) -> Column:
        age_before, age_after = (
            elapsed_micros("event_time", progress.now())
            for progress in (step.before, step.after)
        )
        return (age_before <= self.patience) & (age_after > self.patience)

    def evaluate(self, df: DataFrame, step: Step) -> DataFrame:
        now = F.when(F.col("change") == 1, step.after.now()).otherwise(
            step.before.now()
        )
        gap_micros = elapsed_micros("last_seen", F.coalesce("resumed_at", now))
        return find_gaps(df, self.keys, self.patience).filter(
            gap_micros > self.patience
        )

    def carry(self, df: DataFrame, findings: DataFrame, step: Step) -> DataFrame:
        return _retain_since_last_finalized(df, step)


def watch_alarms(run: StreamRun, margin: int = 3) -> Reader:
    """Raise an alarm when a sensor exceeds its threshold, and clear it only at ``margin`` or more below it."""
    return _Hysteresis(margin).watch(run)


def watch_rises(
    run: StreamRun, min_rise: int = 4, within: timedelta = timedelta(seconds=60)
) -> Reader:
    """Report increases of at least ``min_rise`` between consecutive readings at most ``within`` apart.

    Implausible readings are ignored.
    """
    return _Rise(min_rise, to_micros(within)).watch(run)


def watch_notifications(
    run: StreamRun, wait: timedelta = timedelta(seconds=60)
) -> Reader:
    """Emit at most one high-reading notification per sensor per ``wait``, with a count of suppressed alerts."""
    return _Cooldown(to_micros(wait)).watch(run)


def watch_silences(
    run: StreamRun, patience: timedelta = timedelta(seconds=60)
) -> Reader:
    """Report a sensor when its inactivity exceeds the ``patience`` timeout, and again when it resumes.

    Messages from any sensor advance the stream time, so the timeout fires without a message from the inactive one.
    """
    return _Silence(to_micros(patience)).watch(run)


def hysteresis_alarm_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Raise and clear alarms with hysteresis to prevent flapping near the threshold."""
    return run_recorded(watch_alarms, spark, data_dir, out_dir, rules)


def rapid_rise_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Detect rapid rises, e.g. from a fire or burst pipe, even before readings reach the threshold."""
    return run_recorded(watch_rises, spark, data_dir, out_dir, rules)


def alert_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit at most one notification per sensor per minute, with the number of suppressed alerts."""
    return run_recorded(watch_notifications, spark, data_dir, out_dir, rules)


def silent_sensor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report inactivity gaps longer than a minute, with the times each sensor was last seen and resumed."""
    return run_recorded(watch_silences, spark, data_dir, out_dir, rules)

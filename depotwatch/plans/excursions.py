"""Timing and duration of temperature and humidity excursions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    date_from_epoch_day,
    elapsed_micros,
    to_micros,
)
from depotwatch.functions.integers import buckets_between, floor_div
from depotwatch.functions.status import is_high, sensor_reading, classify_state
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_complete_readings,
    get_points_for_timeline,
)
from depotwatch.operators.registry import with_location
from depotwatch.operators.timeline import (
    Timeline,
    apply_per_series,
    following,
    last_known,
    previous,
)
from depotwatch.sources.tables import READINGS, WAREHOUSES


def find_status_changes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each warehouse's initial state and state transitions, forward-filling values with no age limit."""
    sensors = {"temperature": rules.temperature, "humidity": rules.humidity}

    def detect_transitions(df: DataFrame, timeline: Timeline) -> DataFrame:
        value_cols = {
            f"new_{metric}": sensor_reading(sensor)
            for metric, sensor in sensors.items()
        }
        updates = (
            filter_complete_readings(df)
            .withColumns(value_cols)
            .select("warehouse_id", "event_time", *value_cols)
        )
        per_timestamp = timeline.combine(
            updates, *(F.max(name).alias(name) for name in value_cols)
        )
        changes = (
            timeline.scan(
                per_timestamp,
                **{metric: last_known(f"new_{metric}") for metric in sensors},
            )
            .withColumn("previous_state", classify_state(rules))
            .withColumns(
                {metric: F.coalesce(f"new_{metric}", metric) for metric in sensors}
            )
            .withColumn("state", classify_state(rules))
            .filter(F.col("state") != F.col("previous_state"))
        )
        return timeline.scan(changes, next_change_at=following("event_time"))

    return apply_per_series(readings, ["warehouse_id"], detect_transitions).select(
        "warehouse_id",
        F.col("event_time").alias("changed_at"),
        F.nullif("previous_state", F.lit("unknown")).alias("previous_state"),
        "state",
        *sensors,
        "next_change_at",
    )


def status_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the status changes for each warehouse."""
    return find_status_changes(READINGS.read(spark, data_dir), rules)


def find_alert_episodes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per episode of consecutive high points from a sensor.

    Only a normal point ends an episode; a gap in the data does not. An episode and its recovery point share the same
    preceding normal point, whose timestamp is used as the grouping key.
    """
    high_flag = is_high(rules)
    event_time = F.col("event_time")

    def aggregate_episodes(df: DataFrame, timeline: Timeline) -> DataFrame:
        series = get_points_for_timeline(timeline, df)
        return (
            timeline.scan(
                series,
                was_high=previous(high_flag),
                last_normal=last_known(F.when(~high_flag, event_time)),
            )
            .filter(high_flag | F.col("was_high"))
            .groupBy(*SERIES_KEYS, "last_normal")
            .agg(
                F.min(event_time).alias("started_at"),
                F.max(F.when(high_flag, event_time)).alias("last_high_at"),
                F.max(F.when(~high_flag, event_time)).alias("recovered_at"),
                F.count_if(high_flag).alias("points"),
                F.max("reading").alias("peak"),
            )
            .drop("last_normal")
        )

    return apply_per_series(readings, SERIES_KEYS, aggregate_episodes)


def alert_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group consecutive high readings into excursions with a start time, peak value and recovery time."""
    return find_alert_episodes(READINGS.read(spark, data_dir), rules)


def estimate_recovery(episodes: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Estimate the share of excursions still high after each number of ``hours``, per region and metric.

    Uses the Kaplan-Meier estimator: an excursion with no observed recovery is right-censored and counts as
    ``ongoing`` for as long as it was observed. Excluding it would make recovery look faster than it is. Hours with
    no recovered or censored excursions are omitted.
    """
    duration_hours = (
        floor_div(
            elapsed_micros("started_at", F.coalesce("recovered_at", "last_high_at")),
            HOUR,
        )
        + 1
    )
    per_sensor = episodes.groupBy(*SERIES_KEYS, duration_hours.alias("hours")).agg(
        F.count("*").alias("ended"), F.count("recovered_at").alias("recovered")
    )
    curve_window = Window.partitionBy("region_name", "metric")
    survival_probability = F.product(1 - F.col("recovered") / F.col("ongoing")).over(
        curve_window.orderBy("hours")
    )
    return (
        with_location(per_sensor, warehouses)
        .groupBy("region_name", "metric", "hours")
        .agg(F.sum("ended").alias("ended"), F.sum("recovered").alias("recovered"))
        .withColumn(
            "ongoing", F.sum("ended").over(curve_window.orderBy(F.desc("hours")))
        )
        .select(
            "region_name",
            "metric",
            "hours",
            "ongoing",
            "recovered",
            survival_probability.alias("still_high_share"),
        )
    )


def recovery_curve(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how quickly each region recovers from excursions."""
    episodes = find_alert_episodes(READINGS.read(spark, data_dir), rules)
    return estimate_recovery(episodes, WAREHOUSES.read(spark, data_dir))


def measure_time_above_threshold(
    readings: DataFrame,
    max_fill_duration: timedelta = timedelta(hours=2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute seconds observed, seconds above the threshold and the time-weighted mean per sensor and day.

    Each value is forward-filled to the next point for at most ``max_fill_duration``, so outages count as unobserved.
    """
    start = F.unix_micros("event_time")
    end = F.col("end")
    day = F.col("day")
    duration = F.col("held")

    def compute_time_weighted_stats(df: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.scan(get_points_for_timeline(timeline, df), end=following(start))
            .filter(end.isNotNull())
            .withColumn("end", F.least(end, start + to_micros(max_fill_duration)))
            .withColumn("day", F.explode(buckets_between(start, end - 1, DAY)))
            .withColumn(
                "held", F.least(end, (day + 1) * DAY) - F.greatest(start, day * DAY)
            )
            .groupBy(*SERIES_KEYS, date_from_epoch_day(day).alias("event_date"))
            .agg(
                (F.sum(duration) / SECOND).alias("observed_seconds"),
                (F.sum(F.when(is_high(rules), duration).otherwise(0)) / SECOND).alias(
                    "high_seconds"
                ),
                (
                    F.sum(duration.cast("double") * F.col("reading")) / F.sum(duration)
                ).alias("weighted_mean"),
            )
        )

    return apply_per_series(readings, SERIES_KEYS, compute_time_weighted_stats)


def time_above_threshold(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the time observed and the time above the threshold per sensor and day."""
    return measure_time_above_threshold(READINGS.read(spark, data_dir), rules=rules)

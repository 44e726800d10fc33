"""Detect persistent shifts in a sensor's level, which indicate lost calibration.

Other sources of variation are removed first. Subtracting the sensor's baseline for each hour of the day removes
daily seasonality. Equipment failures only increase readings, so each day's level is a low quantile of its hours.
Subtracting the fleet-wide trend removes shared weather effects, and a three-day rolling median removes
failures that last a whole day. Binary segmentation then splits the series for as long as it finds a large, distinct
and persistent change point. Window functions process at most one row per sensor and hour.
"""

from operator import sub

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.functions.clock import HOUR, bucket, date_from_epoch_day
from depotwatch.functions.integers import floor_div
from depotwatch.operators.medians import compute_medians
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_plausible_readings,
    union_all,
)
from depotwatch.scratch import Scratch, materialize
from depotwatch.sources.tables import READINGS

# Baseline quantile: low enough to exclude most failures, but high enough to ignore a single outlier hour.
_CALM = 0.15
# In a small fleet, one sensor's shift can look like a shared trend. The trend gets half weight at this many peers.
_PEERS_FOR_HALF_WEIGHT = 2
# The fleet-wide trend is measured in tenths of a degree or percent.
_LEVEL_SCALE = 10
# Size of the long window on each side of a change point, as a multiple of ``min_days``.
_LONG_WINDOW_FACTOR = 3


def compute_daily_levels(readings: DataFrame) -> DataFrame:
    """Compute each sensor's daily ``hours`` with readings, ``median``, and ``level`` net of weather and failures."""
    sensor_window = Window.partitionBy(*SERIES_KEYS)
    baseline = F.percentile("mean", _CALM).over(
        Window.partitionBy(*SERIES_KEYS, F.pmod("hour", F.lit(24)))
    )
    daily_stats = materialize(
        filter_plausible_readings(readings)
        .groupBy(*SERIES_KEYS, bucket("event_time", HOUR).alias("hour"))
        .agg(F.avg("reading").alias("mean"))
        .repartition(*SERIES_KEYS)
        .withColumn("above", F.col("mean") - baseline)
        .groupBy(*SERIES_KEYS, floor_div(F.col("hour"), 24).alias("day"))
        .agg(
            F.median("mean").alias("median"),
            F.percentile("above", _CALM).alias("calm"),
            F.count("*").alias("hours"),
        )
        .withColumn(
            "departure",
            F.rint(
                _LEVEL_SCALE * (F.col("calm") - F.median("calm").over(sensor_window))
            ).cast("int"),
        )
    )
    support = F.pow((F.col("size") - 1) / _PEERS_FOR_HALF_WEIGHT, 2)
    fleet_trend = F.col("median") / _LEVEL_SCALE * support / (1 + support)
    weather = compute_medians(daily_stats, ["metric", "day"], "departure").select(
        "metric", "day", fleet_trend.alias("weather")
    )
    detrended = F.col("calm") - F.col("weather")
    day_window = sensor_window.orderBy("day")
    # The first and last days have neighbours on only one side, so use the two nearest days on that side.
    prev_level = F.coalesce(
        F.lag(detrended).over(day_window),
        F.lead(detrended, 2).over(day_window),
        detrended,
    )
    next_level = F.coalesce(
        F.lead(detrended).over(day_window),
        F.lag(detrended, 2).over(day_window),
        detrended,
    )
    level = F.sort_array(F.array(prev_level, detrended, next_level))[1]
    return daily_stats.join(weather, ["metric", "day"]).select(
        *SERIES_KEYS, "day", "hours", "median", level.alias("level")
    )


def split_at_shifts(
    daily_levels: DataFrame,
    min_shift: float = 2.5,
    min_days: int = 4,
    min_effect_size: float = 2.0,
) -> DataFrame:
    """Return one row per stable segment, with its measured ``level`` and its ``shift`` from the previous segment.

    A change point needs a shift of at least ``min_shift`` and ``min_effect_size`` pooled standard deviations, with
    ``min_days`` on both sides. The shift excludes weather effects and is null for a sensor's first segment.
    Days are weighted by their hour count, since a sparse day may capture only a failure.
    """
    scratch = Scratch(daily_levels.sparkSession)
    final_segments = []
    daily_levels = daily_levels.withColumn(
        "since", F.min("day").over(Window.partitionBy(*SERIES_KEYS))
    )
    while True:
        evaluated = scratch.save(
            _with_best_change_point(daily_levels, min_shift, min_days, min_effect_size)
        )
        final_segments.append(evaluated.filter(F.col("step_day").isNull()))
        to_split = evaluated.filter(F.col("step_day").isNotNull())
        if to_split.isEmpty():
            break
        segment_start = F.when(
            F.col("day") >= F.col("step_day"), F.col("step_day")
        ).otherwise(F.col("since"))
        daily_levels = to_split.withColumn("since", segment_start).drop("step_day")

    sensor_window = Window.partitionBy(*SERIES_KEYS).orderBy("since")
    return (
        union_all(final_segments)
        .groupBy(*SERIES_KEYS, "since")
        .agg(
            F.max("day").alias("until"),
            F.count("*").alias("days"),
            F.median("median").alias("median"),
            (F.sum(F.col("hours") * F.col("level")) / F.sum("hours")).alias("steady"),
        )
        .select(
            *SERIES_KEYS,
            F.row_number().over(sensor_window).alias("segment_no"),
            date_from_epoch_day(F.col("since")).alias("first_date"),
            date_from_epoch_day(F.col("until")).alias("last_date"),
            "days",
            F.col("median").alias("level"),
            (F.col("steady") - F.lag("steady").over(sensor_window)).alias("shift"),
        )
    )


def _with_best_change_point(
    daily_levels: DataFrame, min_shift: float, min_days: int, min_effect_size: float
) -> DataFrame:
    """Add ``step_day``, the best change point in each segment, or null if the segment is stable.

    A shift must appear in both the short and the long window, which rules out brief local weather effects.
    Bounding the long window also detects shifts that a later recalibration reverses.
    """
    segment_window = Window.partitionBy(*SERIES_KEYS, "since")

    def aggregate_before_after(
        agg_expr: Column, window_days: int
    ) -> tuple[Column, Column]:
        day_window = segment_window.orderBy("day")
        return agg_expr.over(day_window.rowsBetween(-window_days, -1)), agg_expr.over(
            day_window.rowsBetween(0, window_days - 1)
        )

    def compute_weighted_means(value: Column, window_days: int) -> list[Column]:
        totals, hours = (
            aggregate_before_after(F.sum(F.col("hours") * factor), window_days)
            for factor in (value, 1)
        )
        return [total / weight for total, weight in zip(totals, hours, strict=True)]

    long_window_days = _LONG_WINDOW_FACTOR * min_days
    level = F.col("level")
    short_shift, long_shift = (
        F.abs(sub(*compute_weighted_means(level, window_days)))
        for window_days in (min_days, long_window_days)
    )
    variance_sum = sum(compute_weighted_means(level * level, long_window_days)) - sum(
        mean * mean for mean in compute_weighted_means(level, long_window_days)
    )
    pooled_stddev = F.sqrt(F.abs(variance_sum) / 2)
    is_change_point = (
        (F.least(*aggregate_before_after(F.count("*"), long_window_days)) >= min_days)
        & (F.least(short_shift, long_shift) >= min_shift)
        & (long_shift >= min_effect_size * pooled_stddev)
    )
    scored = daily_levels.withColumn(
        "step", F.when(is_change_point, short_shift + long_shift)
    )
    best_change_point = F.max(
        F.when(F.col("step").isNotNull(), F.struct("step", "day"))
    ).over(segment_window)
    return scored.withColumn("step_day", best_change_point["day"]).drop("step")


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's history at persistent level shifts, which indicate lost calibration."""
    return split_at_shifts(compute_daily_levels(READINGS.read(spark, data_dir)))

"""Per-sensor time series analysis: resampling, smoothing, downsampling, anomaly detection and correlation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    bucket,
    bucket_start,
    elapsed_micros,
    to_micros,
)
from depotwatch.functions.integers import buckets_between, floor_div
from depotwatch.functions.moments import Moments, to_wide_decimal
from depotwatch.functions.status import sensor_reading
from depotwatch.operators.readings import (
    SERIES_KEYS,
    is_plausible,
    filter_plausible_readings,
    points,
)
from depotwatch.operators.timeline import (
    Timeline,
    apply_per_series,
    following,
    sum_before,
)
from depotwatch.sources.tables import READINGS

# In half-lives: weights within an era don't overflow a double, and those older than the warm-up are below its precision.
_ERA, _WARM_UP = 900, 64
# Squares are split at this bit and summed as high and low parts, which is as exact as decimals and several times faster.
_HALF_BITS = 31


def resample_hourly(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Resample each sensor to whole hours, interpolating linearly between points up to ``max_gap`` apart.

    Only an hour's first and last point can be adjacent to an hour boundary, so the window needs one row per hour.
    """
    event_micros = F.unix_micros("event_time").alias("instant")
    reading = F.col("reading")
    start = F.col("before.instant")
    end = F.col("first.instant")
    grid_micros = F.col("hour") * HOUR
    # An hour's first point covers the interval since the previous point or, after a long gap, only its own timestamp.
    lower_bound = F.when(end - start <= to_micros(max_gap), start).otherwise(end - 1)
    reading_delta = F.col("first.reading") - F.col("before.reading")
    interpolated = F.col("before.reading") + reading_delta * (grid_micros - start) / (
        end - start
    )
    return (
        filter_plausible_readings(readings)
        .groupBy(bucket("event_time", HOUR).alias("hour"), *SERIES_KEYS)
        .agg(
            F.min(F.struct(event_micros, -reading, reading)).alias("first"),
            F.max(F.struct(event_micros, reading)).alias("last"),
        )
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy(*SERIES_KEYS).orderBy("hour")),
        )
        .filter(floor_div(lower_bound, HOUR) < F.col("hour"))
        .withColumn("hour", F.explode(buckets_between(lower_bound + HOUR, end, HOUR)))
        .select(
            *SERIES_KEYS,
            F.timestamp_micros(grid_micros).alias("grid_time"),
            F.when(grid_micros == end, F.col("first.reading"))
            .otherwise(interpolated)
            .alias("estimate"),
            F.when(grid_micros == end, 0.0)
            .otherwise((end - start) / SECOND)
            .alias("gap_seconds"),
        )
    )


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to whole hours, interpolating across short gaps."""
    return resample_hourly(READINGS.read(spark, data_dir))


def find_anomalies(
    readings: DataFrame,
    lookback: timedelta = timedelta(hours=24),
    min_points: int = 12,
    sigmas: int = 3,
) -> DataFrame:
    """Find points more than ``sigmas`` standard deviations from the sensor's mean over the preceding ``lookback``."""
    reading = F.col("reading").cast("long")

    def compute_rolling_sums(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.trailing_sums(
            points(df, timeline.size),
            to_micros(lookback),
            context_points=F.lit(1),
            total=reading,
            upper_squares=F.shiftright(reading * reading, _HALF_BITS),
            lower_squares=reading * reading % 2**_HALF_BITS,
        )

    sum_of_squares = to_wide_decimal(F.col("upper_squares")) * 2**_HALF_BITS + F.col(
        "lower_squares"
    )
    moments = Moments(F.col("context_points"), F.col("total"), sum_of_squares)
    is_anomaly = F.when(
        moments.count >= min_points, moments.is_outlier(reading, sigmas)
    )
    return (
        apply_per_series(readings, SERIES_KEYS, compute_rolling_sums)
        .filter(F.when(is_anomaly, moments.deviation() > 0))
        .select(
            *SERIES_KEYS,
            "event_time",
            "reading",
            "context_points",
            moments.mean().alias("context_mean"),
            moments.deviation().alias("context_sd"),
        )
    )


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their sensor's previous 24 hours."""
    return find_anomalies(READINGS.read(spark, data_dir))


def smooth_exponentially(
    readings: DataFrame, half_life: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return each point with ``smoothed``, its exponentially weighted moving average with the given ``half_life``.

    The average equals the reading minus all earlier deltas between points, each decayed by its age. This is a
    running sum of deltas multiplied by ``2^(t / half_life)`` and divided by the current scale, so it needs no
    iteration. The scale resets in each era (a fixed time bucket), using the end of the previous era as a warm-up.
    """
    half_life_micros = to_micros(half_life)
    reading = F.col("reading")
    event_micros = F.unix_micros("event_time")
    eras = F.explode(
        buckets_between(
            event_micros,
            event_micros + _WARM_UP * half_life_micros,
            _ERA * half_life_micros,
        )
    )
    scale = F.pow(
        2.0,
        elapsed_micros(
            bucket_start(F.col("era"), _ERA * half_life_micros), "event_time"
        )
        / half_life_micros,
    )

    def sum_scaled_deltas(df: DataFrame, timeline: Timeline) -> DataFrame:
        era_timeline = timeline.within("era")
        with_next = era_timeline.scan(
            points(df, timeline.size).withColumn("era", eras), after=following(reading)
        )
        return era_timeline.scan(
            with_next, trail=sum_before((F.col("after") - reading) * scale)
        )

    return (
        apply_per_series(
            readings.filter(is_plausible()), SERIES_KEYS, sum_scaled_deltas
        )
        .filter(F.col("era") == bucket("event_time", _ERA * half_life_micros))
        .select(
            *SERIES_KEYS,
            "event_time",
            reading,
            (reading - F.col("trail") / scale).alias("smoothed"),
        )
    )


def smoothed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each sensor's irregular series with exponential decay in time."""
    return smooth_exponentially(READINGS.read(spark, data_dir))


def downsample(readings: DataFrame) -> DataFrame:
    """Keep the first, last, minimum and maximum point per sensor and day, breaking ties by earliest event time."""
    event_time = F.col("event_time")
    reading = F.col("reading")

    def min_point_by(sort_key: Column) -> Column:
        min_point = F.min(F.struct(sort_key.alias("rank"), event_time, reading))
        return F.struct(
            min_point["event_time"].alias("event_time"),
            min_point["reading"].alias("reading"),
        )

    sort_keys = (
        F.unix_micros(event_time),
        -F.unix_micros(event_time),
        reading.cast("long"),
        -reading.cast("long"),
    )
    return (
        points(readings)
        .groupBy(*SERIES_KEYS, bucket(event_time, DAY))
        .agg(
            F.array_distinct(F.array(*map(min_point_by, sort_keys))).alias("kept"),
            F.count("*").alias("day_points"),
        )
        .select(*SERIES_KEYS, F.inline("kept"), "day_points")
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for charts while preserving its daily extremes."""
    return downsample(READINGS.read(spark, data_dir))


def compute_lagged_correlations(
    readings: DataFrame,
    max_lag: int = 3,
    min_hours: int = 24,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correlate hourly temperature with the humidity ``lag_hours`` later, per warehouse and lag.

    The correlation is null where either series is constant.
    """
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    hour_window = Window.partitionBy("warehouse_id").orderBy("hour")
    lagged = [
        F.struct(
            F.lit(lag).alias("lag_hours"),
            F.max(humidity).over(hour_window.rangeBetween(lag, lag)).alias("humidity"),
        )
        for lag in range(-max_lag, max_lag + 1)
    ]
    both_vary = (F.min(temperature) < F.max(temperature)) & (
        F.min(humidity) < F.max(humidity)
    )
    pearson = F.try_divide(
        F.covar_pop(temperature, humidity),
        F.stddev_pop(temperature) * F.stddev_pop(humidity),
    )
    return (
        filter_plausible_readings(readings)
        .groupBy("warehouse_id", bucket("event_time", HOUR).alias("hour"))
        .agg(
            F.avg(sensor_reading(rules.temperature)).alias("temperature"),
            F.avg(sensor_reading(rules.humidity)).alias("humidity"),
        )
        .withColumn("lagged", F.array(*lagged))
        .select("warehouse_id", temperature, F.inline("lagged"))
        .dropna()
        .groupBy("warehouse_id", "lag_hours")
        .agg(
            F.count("*").alias("hours_matched"),
            F.when(
                both_vary, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
            ).alias("correlation"),
        )
        .filter(F.col("hours_matched") >= min_hours)
    )


def temperature_humidity_correlation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the correlation between temperature and humidity per warehouse, at lags of up to three hours."""
    return compute_lagged_correlations(READINGS.read(spark, data_dir), rules=rules)

"""Daily sensor profiles (current level plus daily seasonality), used as the baseline by all predictive jobs."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotwatch.config import Sensor
from depotwatch.functions.clock import HOUR, bucket, bucket_start
from depotwatch.functions.status import is_from_sensor
from depotwatch.operators.readings import filter_plausible_readings

_LEVEL_HALF_LIFE_HOURS = 120
# Smooth across hours of day with a triangular kernel (weights 3, 2, 1) and shrink towards a flat prior of weight 3.
_KERNEL_RADIUS = 3
_FLAT_PRIOR_WEIGHT = 3.0


def to_epoch_hour(timestamp: datetime) -> int:
    """Convert an hour-aligned timestamp to hours since the Unix epoch, as used by ``hourly_means``."""
    epoch_hour, remainder = divmod(
        timestamp - datetime(1970, 1, 1, tzinfo=UTC), timedelta(hours=1)
    )
    if remainder:
        raise ValueError(f"{timestamp} is not a whole hour in UTC")
    return epoch_hour


def hour_start() -> Column:
    return bucket_start(F.col("hour"), HOUR).alias("hour_start")


def hourly_means(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Return the count, mean and peak of the sensor's plausible readings per warehouse and epoch ``hour``."""
    return (
        filter_plausible_readings(readings)
        .filter(is_from_sensor(sensor))
        .groupBy("warehouse_id", bucket("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("reading").alias("mean"),
            F.max("reading").alias("peak"),
        )
    )


def fit_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Fit each warehouse's baseline, ``usual``: 24 expected values, one per hour of day, as of ``last_hour``.

    Hourly means are first clipped to one IQR beyond the warehouse's quartiles, so that cooling failures don't distort
    the baseline. Seasonality is estimated from all days, while the level is exponentially weighted towards recent ones.
    """
    by_warehouse = Window.partitionBy("warehouse_id")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    value = F.col("value")
    recency = F.col("recency")
    by_hour_of_day = (
        hourly.withColumn(
            "quartiles", F.percentile("mean", [0.25, 0.75]).over(by_warehouse)
        )
        .withColumn(
            "recency",
            F.pow(
                0.5,
                (F.max("hour").over(by_warehouse) - F.col("hour"))
                / _LEVEL_HALF_LIFE_HOURS,
            ),
        )
        .withColumn("value", F.least(F.greatest("mean", 2 * q1 - q3), 2 * q3 - q1))
        .groupBy("warehouse_id", F.pmod("hour", F.lit(24)).alias("of_day"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(value).alias("typical"),
            F.sum(recency).alias("recency"),
            F.sum(recency * value).alias("recent"),
            F.max("hour").alias("last_hour"),
            F.max_by("mean", "hour").alias("last_mean"),
        )
    )
    warehouse_stats = by_hour_of_day.groupBy("warehouse_id").agg(
        F.sort_array(
            F.collect_list(F.struct("of_day", "hours", "typical", "recency"))
        ).alias("day"),
        (F.sum(F.col("hours") * F.col("typical")) / F.sum("hours")).alias("average"),
        *(F.sum(name).alias(name) for name in ("hours", "recency", "recent")),
        F.max("last_hour").alias("last_hour"),
        F.max_by("last_mean", "last_hour").alias("last_mean"),
    )
    weighted_seasonal_sum = _sum_over_day(
        lambda stats: stats["recency"] * F.col("cycle")[stats["of_day"]]
    )
    return (
        warehouse_stats.withColumn(
            "cycle", F.transform(F.sequence(F.lit(0), F.lit(23)), _smoothed_offset)
        )
        .withColumn("level", (F.col("recent") - weighted_seasonal_sum) / recency)
        .withColumn(
            "usual", F.transform("cycle", lambda offset: F.col("level") + offset)
        )
        .select("warehouse_id", "hours", "usual", "last_hour", "last_mean")
    )


def baseline_at_hour(hour: Column) -> Column:
    return F.col("usual")[F.pmod(hour, F.lit(24))]


def _sum_over_day(term_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate("day", F.lit(0.0), lambda acc, stats: acc + term_fn(stats))


def _smoothed_offset(of_day: Column) -> Column:
    def kernel_weight(stats: Column) -> Column:
        distance = F.abs(F.pmod(stats["of_day"] - of_day + 12, F.lit(24)) - 12)
        return stats["hours"] * F.greatest(_KERNEL_RADIUS - distance, F.lit(0))

    weighted_offset_sum = _sum_over_day(
        lambda stats: kernel_weight(stats) * (stats["typical"] - F.col("average"))
    )
    return weighted_offset_sum / (_sum_over_day(kernel_weight) + _FLAT_PRIOR_WEIGHT)

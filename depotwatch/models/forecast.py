"""Hourly predictions: multi-day temperature forecasts and humidity estimates during sensor outages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.models import DEFAULT_CUTOFF
from depotwatch.models.cycles import (
    fit_daily_profiles,
    to_epoch_hour,
    hour_start,
    hourly_means,
    baseline_at_hour,
)
from depotwatch.scratch import Scratch, materialize
from depotwatch.sources.tables import READINGS

# Fraction of a residual from the daily baseline that remains after one hour.
_PERSISTENCE = 0.85
# Ridge penalty, in squared degrees, that shrinks a warehouse's slope toward 0 when data is sparse.
_SLOPE_REGULARIZATION = 25.0


def forecast_temperature(
    readings: DataFrame,
    cutoff: datetime,
    hours_ahead: int = 72,
    min_hours: int = 48,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast hourly mean temperature from ``cutoff`` for warehouses with at least ``min_hours`` hours of history.

    The forecast is the warehouse's daily baseline plus its latest residual, which decays exponentially.
    """
    history = hourly_means(
        readings.filter(F.col("event_time") < cutoff), rules.temperature
    )
    return _forecast(history, to_epoch_hour(cutoff), hours_ahead, min_hours).select(
        "warehouse_id", hour_start(), "forecast"
    )


def _forecast(
    history: DataFrame, cutoff_hour: int, hours_ahead: int, min_hours: int
) -> DataFrame:
    hour = F.col("hour")
    decayed_residual = (
        F.col("last_mean") - baseline_at_hour(F.col("last_hour"))
    ) * F.pow(_PERSISTENCE, hour - F.col("last_hour"))
    return (
        fit_daily_profiles(history)
        .filter(F.col("hours") >= min_hours)
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(cutoff_hour), F.lit(cutoff_hour + hours_ahead - 1))
            ),
        )
        .select(
            "warehouse_id",
            hour,
            (baseline_at_hour(hour) + decayed_residual).alias("forecast"),
        )
    )


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast each warehouse's hourly temperature three days ahead."""
    return forecast_temperature(READINGS.read(spark, data_dir), cutoff, rules=rules)


def score_forecast(
    readings: DataFrame,
    cutoff: datetime,
    hours_ahead: int = 72,
    min_hours: int = 48,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the mean absolute ``error`` and the ``bias`` of the forecast from ``cutoff``, per hour ahead.

    ``naive_error`` is the error of predicting each warehouse's historical mean, which any useful forecast must beat.
    """
    cutoff_hour = to_epoch_hour(cutoff)
    hourly_stats = materialize(hourly_means(readings, rules.temperature))
    is_before_cutoff = F.col("hour") < cutoff_hour
    error = F.col("forecast") - F.col("mean")
    historical_means = (
        hourly_stats.filter(is_before_cutoff)
        .groupBy("warehouse_id")
        .agg(F.avg("mean").alias("average"))
    )
    return (
        _forecast(
            hourly_stats.filter(is_before_cutoff), cutoff_hour, hours_ahead, min_hours
        )
        .join(historical_means, "warehouse_id")
        .join(hourly_stats.filter(~is_before_cutoff), ["warehouse_id", "hour"])
        .groupBy((F.col("hour") - cutoff_hour + 1).alias("hours_ahead"))
        .agg(
            F.count("*").alias("warehouses"),
            F.avg(F.abs(error)).alias("error"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(F.col("average") - F.col("mean"))).alias("naive_error"),
        )
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the temperature forecast against actual readings to see how far ahead it is reliable."""
    return score_forecast(READINGS.read(spark, data_dir), cutoff, rules=rules)


def estimate_humidity(
    readings: DataFrame,
    cutoff: datetime,
    min_hours: int = 48,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate mean humidity for each hour from ``cutoff`` that has a temperature, ignoring its humidity readings.

    The estimate is the warehouse's baseline humidity plus the temperature residual times a per-warehouse slope,
    fitted by ridge regression on historical residuals.
    """
    hour = F.col("hour")
    scratch = Scratch(readings.sparkSession)
    is_before_cutoff = hour < to_epoch_hour(cutoff)
    temperatures = scratch.save(hourly_means(readings, rules.temperature))
    residuals = temperatures.join(
        scratch.save(fit_daily_profiles(temperatures.filter(is_before_cutoff))),
        "warehouse_id",
        "left",
    )
    residuals = residuals.select(
        "warehouse_id",
        hour,
        F.coalesce(F.col("mean") - baseline_at_hour(hour), F.lit(0.0)).alias("warmer"),
    )
    humidities = scratch.save(
        hourly_means(readings.filter(F.col("event_time") < cutoff), rules.humidity)
    )
    humidity_profiles = scratch.save(
        fit_daily_profiles(humidities)
        .filter(F.col("hours") >= min_hours)
        .select("warehouse_id", "usual")
    )
    temp_residual = F.col("warmer")
    humidity_residual = F.col("mean") - baseline_at_hour(hour)
    slopes = (
        humidities.join(residuals, ["warehouse_id", "hour"])
        .join(humidity_profiles, "warehouse_id")
        .groupBy("warehouse_id")
        .agg(
            (
                F.sum(temp_residual * humidity_residual)
                / (F.sum(temp_residual * temp_residual) + _SLOPE_REGULARIZATION)
            ).alias("slope")
        )
    )
    estimate = baseline_at_hour(hour) + F.coalesce("slope", F.lit(0.0)) * temp_residual
    return (
        residuals.filter(~is_before_cutoff)
        .join(humidity_profiles.join(slopes, "warehouse_id", "left"), "warehouse_id")
        .select("warehouse_id", hour_start(), estimate.alias("estimated_humidity"))
    )


def humidity_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate humidity from temperature, so that a warehouse keeps a status while its humidity sensor is down."""
    return estimate_humidity(READINGS.read(spark, data_dir), cutoff, rules=rules)

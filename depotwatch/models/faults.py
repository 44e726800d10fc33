"""Rank sensors for maintenance by how far they deviate from healthy sensors.

A single pass aggregates the readings per sensor and ingest hour, which is unaffected by sensor clock errors. All five
fault metrics are computed from those aggregates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import HOUR, SECOND, bucket, elapsed_micros
from depotwatch.functions.integers import floor_div
from depotwatch.operators.medians import with_peer_median
from depotwatch.operators.numbering import with_row_number
from depotwatch.operators.readings import SERIES_KEYS, is_plausible
from depotwatch.operators.registry import join_known_sites
from depotwatch.scratch import materialize
from depotwatch.sources.tables import READINGS, WAREHOUSES

# Maps each fault to its metric column and the minimum spread assumed among healthy sensors.
_FAULT_METRICS = {
    "glitches": ("glitch_share", 0.005),
    "flat": ("flat_share", 0.01),
    "dropouts": ("dropout_share", 0.02),
    "clock": ("clock_error_seconds", 3.0),
    "site_disagreement": ("site_gap", 0.5),
}
# The distance from a normal distribution's median to its quartiles, in standard deviations.
_NORMAL_QUARTILE_Z = 0.6745
# Minimum hours at a constant value to count as a flatline, and consecutive missed polls to count as a dropout.
_MIN_FLAT_HOURS, _MIN_MISSED_POLLS = 8, 3
# With fewer peers at a site, there is no way to tell which sensor is the outlier.
_MIN_PEERS = 2
# Number of reporting hours at which a sensor's fault metrics get half weight.
_HALF_EVIDENCE_HOURS = 24


def compute_fault_metrics(
    readings: DataFrame, warehouses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute one metric per fault for each sensor, ``registered`` or not; null where data is insufficient.

    ``evidence`` grows from 0 to 1 with the number of ``hours`` that have readings, so it is near 0 for a mistyped ID.
    Flatline and dropout hours are fractions of the table's ingest period. A sensor that never reported
    has a dropout share of 1. Clock error is the 90th percentile of the daily errors, so that drift is not averaged
    away. Days are weighted by their hour count.
    """
    ingest_hour = bucket("ingest_time", HOUR)
    hours = F.col("hours")
    first_hour, last_hour = (
        readings.agg(F.min(ingest_hour), F.max(ingest_hour)).fillna(0).first()
    )
    period_hours = last_hour - first_hour + 1
    daily_stats = materialize(
        _aggregate_sensor_days(
            _aggregate_sensor_hours(readings.dropna(subset="warehouse_id")),
            first_hour,
            last_hour,
        )
    )
    sensor_metrics = daily_stats.groupBy(*SERIES_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum(hours).alias("hours"),
        (F.sum("glitches") / F.sum("readings")).alias("glitch_share"),
        (F.sum("flat_hours") / period_hours).alias("flat_share"),
        (F.sum("silent_hours") / period_hours).alias("dropout_share"),
        (F.percentile("clock_error", 0.9, hours) / SECOND).alias("clock_error_seconds"),
    )
    levels = join_known_sites(daily_stats.dropna(subset="level"), warehouses)
    site_gaps = (
        with_peer_median(levels, ["site_id", "metric", "day"], "level")
        .filter(F.col("peers") >= _MIN_PEERS)
        .groupBy(*SERIES_KEYS)
        .agg(
            (
                F.sum(hours * F.abs(F.col("level") - F.col("peer_median")))
                / F.sum(hours)
            ).alias("site_gap")
        )
    )
    support = F.pow(hours / _HALF_EVIDENCE_HOURS, 2)
    return (
        warehouses.select(
            "warehouse_id", F.explode(F.lit(rules.metrics)).alias("metric")
        )
        .withColumn("registered", F.lit(True))
        .join(sensor_metrics, SERIES_KEYS, "full")
        .join(site_gaps, SERIES_KEYS, "left")
        .fillna(
            {
                "registered": False,
                "readings": 0,
                "hours": 0,
                "flat_share": 0.0,
                "dropout_share": 1.0,
            }
        )
        .withColumn("evidence", support / (1 + support))
    )


def _aggregate_sensor_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per sensor and ingest ``hour``.

    The smallest ingest delay in an hour best estimates the clock error, since other readings may have arrived late.
    """
    plausible_value = F.when(is_plausible(), F.col("reading"))
    return readings.groupBy(
        *SERIES_KEYS, bucket("ingest_time", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(plausible_value.isNull()).alias("glitches"),
        F.avg(plausible_value).alias("mean"),
        F.when(
            F.min(plausible_value) == F.max(plausible_value), F.min(plausible_value)
        ).alias("only_value"),
        F.min(F.abs(elapsed_micros("event_time", "ingest_time"))).alias("clock_error"),
    )


def _aggregate_sensor_days(
    hourly_stats: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Aggregate per sensor and ``day``. An outage counts on the day it ends, or on the sensor's last day if ongoing.

    ``poll`` is the sensor's polling interval: the median gap between successive hours with readings.
    """
    hour = F.col("hour")
    poll_interval = F.col("poll")
    sensor_window = Window.partitionBy(*SERIES_KEYS)
    hour_window = sensor_window.orderBy("hour")
    preceding_gap = hour - F.coalesce(
        F.lag(hour).over(hour_window) + 1, F.lit(first_hour)
    )
    trailing_gap = F.when(F.lead(hour).over(hour_window).isNull(), last_hour - hour)
    dropout_hours = sum(
        F.when(gap >= _MIN_MISSED_POLLS * poll_interval, gap).otherwise(0)
        for gap in (preceding_gap, trailing_gap)
    )
    is_repeat = F.coalesce(
        F.col("only_value") == F.lag("only_value").over(hour_window), F.lit(False)
    )
    return (
        hourly_stats.withColumn("interval", hour - F.lag(hour).over(hour_window))
        .withColumn(
            "poll", F.coalesce(F.median("interval").over(sensor_window), F.lit(1))
        )
        .withColumns({"silent_hours": dropout_hours, "repeats": is_repeat})
        .withColumn("stretch", F.count_if(~F.col("repeats")).over(hour_window))
        .withColumn(
            "is_flat",
            F.count(hour).over(Window.partitionBy(*SERIES_KEYS, "stretch"))
            >= _MIN_FLAT_HOURS,
        )
        .groupBy(*SERIES_KEYS, floor_div(hour, 24).alias("day"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "glitches", "silent_hours")
            ),
            F.count(hour).alias("hours"),
            F.sum(F.when(F.col("is_flat"), poll_interval).otherwise(0)).alias(
                "flat_hours"
            ),
            F.median("clock_error").alias("clock_error"),
            (F.rint(2 * F.median("mean")) / 2).alias("level"),
        )
    )


def rank_faults(fault_metrics: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Rank sensors by ``score``, with the worst at ``place`` 1, and label each one's ``main_fault``, if any.

    Each fault metric becomes a robust z-score above the median for that sensor type. The spread is estimated from the
    lower half of the values, so faulty sensors cannot inflate it. The score sums logarithms, so several faults
    outweigh a single extreme one. Z-scores are weighted by evidence, but a registered sensor's dropouts count in full.
    """
    fault_metrics = materialize(fault_metrics)
    # Weight sensors by evidence, with up to ten extra rows each, so that mistyped IDs cannot dominate the baseline.
    weighted_rows = fault_metrics.withColumn(
        "vote", F.explode(F.sequence(F.lit(0), F.floor(10 * F.col("evidence"))))
    )
    quartiles = weighted_rows.groupBy("metric").agg(
        *(
            F.percentile_approx(column, [0.25, 0.5]).alias(fault)
            for fault, (column, _) in _FAULT_METRICS.items()
        )
    )
    z_scores = {}
    for fault, (column, min_spread) in _FAULT_METRICS.items():
        lower_quartile = F.col(fault)[0]
        median = F.col(fault)[1]
        spread = F.greatest(
            (median - lower_quartile) / _NORMAL_QUARTILE_Z, F.lit(min_spread)
        )
        weight = F.when(
            F.col("registered") & F.lit(fault == "dropouts"), 1.0
        ).otherwise(F.col("evidence"))
        z_scores[fault] = weight * F.greatest(
            (F.col(column) - median) / spread, F.lit(0.0)
        )

    worst_fault = F.greatest(
        *(
            F.struct(F.col(fault).alias("excess"), F.lit(fault).alias("fault"))
            for fault in _FAULT_METRICS
        )
    )
    scored = (
        fault_metrics.join(quartiles, "metric")
        .withColumns(z_scores)
        .select(
            *SERIES_KEYS,
            sum(
                F.log1p(F.pow(F.col(fault) / z_threshold, 2))
                for fault in _FAULT_METRICS
            ).alias("score"),
            F.when(worst_fault["excess"] > z_threshold, worst_fault["fault"]).alias(
                "main_fault"
            ),
            *fault_metrics.drop(*SERIES_KEYS).columns,
        )
    )
    return with_row_number(scored, [F.desc("score"), *SERIES_KEYS], "place")


def sensor_fault_ranking(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank sensors by glitches, flatlines, dropouts, clock errors and deviation from their site peers."""
    return rank_faults(
        compute_fault_metrics(
            READINGS.read(spark, data_dir),
            WAREHOUSES.read(spark, data_dir),
            rules=rules,
        )
    )

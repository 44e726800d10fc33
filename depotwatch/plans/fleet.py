"""Fleet-wide alert metrics. Readings are aggregated per warehouse before any join or ranking."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import utc_date
from depotwatch.functions.status import is_high
from depotwatch.operators.readings import SERIES_KEYS, filter_complete_readings
from depotwatch.operators.registry import with_location
from depotwatch.scratch import fresh_path
from depotwatch.sinks.day_table import replace_days
from depotwatch.sources.tables import READINGS, WAREHOUSES

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def _reading_and_alert_counts(rules: Rules) -> list[Column]:
    return [F.count("*").alias("readings"), F.count_if(is_high(rules)).alias("alerts")]


def rank_warehouses(
    readings: DataFrame,
    top_n: int = 10,
    min_readings: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` warehouses by share of high readings for each day and metric.

    Spark applies the rank limit in each task before the shuffle, so no task ranks a whole day's warehouses.
    """
    rank_order = F.desc("alert_share"), F.desc("alerts"), F.asc("warehouse_id")
    return (
        filter_complete_readings(readings)
        .groupBy(utc_date("event_time").alias("event_date"), *SERIES_KEYS)
        .agg(*_reading_and_alert_counts(rules))
        .filter((F.col("readings") >= min_readings) & (F.col("alerts") > 0))
        .withColumn("alert_share", F.col("alerts") / F.col("readings"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("event_date", "metric").orderBy(*rank_order)
            ),
        )
        .filter(F.col("place") <= top_n)
        .select(
            "event_date",
            "metric",
            "place",
            "warehouse_id",
            "readings",
            "alerts",
            "alert_share",
        )
    )


def worst_warehouses_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the ten warehouses with the largest share of high readings per day and metric."""
    return rank_warehouses(READINGS.read(spark, data_dir), rules=rules)


def roll_up_alerts(
    readings: DataFrame, warehouses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings, alerts and alerting warehouses per metric at each ``grain``: site, region and fleet."""
    per_sensor = (
        readings.filter(F.col("reading").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(*_reading_and_alert_counts(rules))
    )
    rollup_keys = ["metric", "region_name", "site_id"]
    totals = (
        with_location(per_sensor, warehouses)
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
            F.count(F.when(F.col("alerts") > 0, F.col("warehouse_id"))).alias(
                "alerting_warehouses"
            ),
        )
    )
    grain = (
        F.when(F.col("region_name").isNull(), "fleet")
        .when(F.col("site_id").isNull(), "region")
        .otherwise("site")
    )
    return totals.select("metric", grain.alias("grain"), *totals.columns[1:])


def region_alert_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up reading and alert counts by site, by region and for the whole fleet."""
    return roll_up_alerts(
        READINGS.read(spark, data_dir), WAREHOUSES.read(spark, data_dir), rules
    )


def sketch_alerting_warehouses(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the alert count and a HyperLogLog sketch of alerting warehouses per metric and day."""
    # Hash the IDs first because hll_sketch_agg ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("warehouse_id"), _SKETCH_BITS)
    alerts_by_day = (
        filter_complete_readings(readings)
        .filter(is_high(rules))
        .groupBy("metric", utc_date("event_time").alias("event_date"))
    )
    return alerts_by_day.agg(F.count("*").alias("alerts"), sketch.alias("sketch"))


def estimate_alerting_warehouses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct alerting warehouses per day and trailing 7-day window, using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "metric", F.date_add("event_date", F.col("days_later")).alias("event_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("alerts"))).alias("alerts"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_warehouses"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_warehouses"),
        )
        .filter(F.col("alerts").isNotNull())
    )


def approx_alerting_warehouses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a sketch per metric and day, then estimate the daily and weekly number of alerting warehouses.

    Other days already in ``alert_sketches`` are preserved, so an incremental run still covers full weeks.
    """
    sketches = sketch_alerting_warehouses(READINGS.read(spark, data_dir), rules)
    return estimate_alerting_warehouses(
        replace_days(sketches, f"{out_dir or fresh_path(spark)}/alert_sketches")
    )

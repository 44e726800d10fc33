"""Maintenance jobs for the reading history and its hourly rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    HOUR,
    timestamp_literal,
    truncate,
    utc_date,
    utc_week_start,
)
from depotwatch.functions.status import is_high
from depotwatch.operators.readings import SERIES_KEYS
from depotwatch.scratch import Scratch, fresh_path
from depotwatch.sinks.day_table import overwrite_table
from depotwatch.sinks.merge_table import MergeTable
from depotwatch.sources.tables import READINGS

_HOUR_KEY = [*SERIES_KEYS, "hour_start"]
_HOURLY_SCHEMA = (
    "week DATE, warehouse_id STRING, metric STRING, hour_start TIMESTAMP, "
    "rows BIGINT, readings BIGINT, alerts BIGINT, lowest INT, highest INT, total BIGINT"
)


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per sensor and event time, with the number of source rows in ``versions``.

    Prefers a non-null reading, then the latest ingest time, then the highest ID. Rows with a null warehouse or
    event time cannot be identified as resends, so they are only deduplicated within the same ``reading_id``.
    """
    fallback_key = F.when(
        F.col("warehouse_id").isNull() | F.col("event_time").isNull(),
        F.col("reading_id"),
    )
    priority = F.struct(
        F.col("reading").isNotNull(), "ingest_time", "reading_id", "reading"
    )
    # This is a sort-based aggregation. With event_time as the first key, stored readings are already nearly sorted.
    return (
        readings.groupBy("event_time", *SERIES_KEYS, fallback_key)
        .agg(F.max(priority).alias("kept"), F.count("*").alias("versions"))
        .select(
            "kept.reading_id",
            *SERIES_KEYS,
            "kept.reading",
            "event_time",
            "kept.ingest_time",
            "versions",
        )
    )


def history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated history to ``compacted_readings``, partitioned by date, and return it."""
    deduped_df = deduplicate_readings(READINGS.read(spark, data_dir)).withColumn(
        "event_date", utc_date("event_time")
    )
    return overwrite_table(
        deduped_df, f"{out_dir or fresh_path(spark)}/compacted_readings"
    ).drop("event_date")


def compute_weekly_partials(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute partial aggregates per ingest ``week``, sensor and hour.

    Reloaded rows are exact duplicates, so they fall in the same week. ``rows`` counts every input row, so
    incomplete readings are retained under a null ``hour_start``.
    """
    reading = F.col("reading")
    week = utc_week_start("ingest_time").alias("week")
    hour_start = F.when(
        F.col("warehouse_id").isNotNull() & reading.isNotNull(),
        truncate("event_time", HOUR),
    )
    deduped_df = readings.groupBy(
        week, *SERIES_KEYS, hour_start.alias("hour_start"), "reading_id", reading
    ).count()
    return deduped_df.groupBy("week", *_HOUR_KEY).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("readings"),
        F.count_if(is_high(rules)).alias("alerts"),
        F.min(reading).alias("lowest"),
        F.max(reading).alias("highest"),
        F.sum(reading).alias("total"),
    )


def hourly_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of ``compute_weekly_partials`` results.

    Reloading a week, unchanged or with additional rows, replaces its partial aggregates.
    """

    def select_most_complete(partials: DataFrame) -> DataFrame:
        most_complete = F.max(
            F.struct("rows", "readings", "alerts", "lowest", "highest", "total")
        ).alias("share")
        return (
            partials.groupBy(*_HOUR_KEY, "week")
            .agg(most_complete)
            .select("*", "share.*")
        )

    return MergeTable(spark, path, _HOURLY_SCHEMA, select_most_complete)


def hourly_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge new readings into ``hourly_summary``, one ingest week at a time, and return the hourly aggregates.

    All pending weeks are aggregated in a single scan. Subsequent runs first count the rows per week and merge only
    the weeks whose count has increased. Late readings update their event-time hour regardless of its age.
    """
    readings = READINGS.read(spark, data_dir)
    week = utc_week_start("ingest_time")
    table = hourly_table(spark, f"{out_dir or fresh_path(spark)}/hourly_summary")
    if table.last_load >= 0:
        merged_counts = dict(table.read().groupBy("week").sum("rows").collect())
        weekly_stats = (
            readings.groupBy(week)
            .agg(F.count("*"), F.unix_micros(F.min("ingest_time")))
            .collect()
        )
        pending_weeks = {
            start: min_ts
            for start, count, min_ts in weekly_stats
            if count > merged_counts.get(start, 0)
        }
        # The ingest_time predicate is logically redundant, but enables file skipping.
        min_ingest_time = timestamp_literal(
            min(pending_weeks.values(), default=MAX_TIMESTAMP_MICROS)
        )
        readings = readings.filter(
            (F.col("ingest_time") >= min_ingest_time) & week.isin(list(pending_weeks))
        )
    with Scratch(spark) as scratch:
        partials = scratch.save(compute_weekly_partials(readings, rules), by="week")
        for (week_start,) in sorted(partials.select("week").distinct().collect()):
            table.merge(partials.filter(F.col("week") == week_start))
    return (
        table.read()
        .dropna(subset="hour_start")
        .groupBy(*_HOUR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "alerts")),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            (F.sum("total") / F.sum("readings")).alias("mean_reading"),
        )
    )

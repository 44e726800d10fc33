"""Alert limits: statistics for tuning them, their history per warehouse, and the resulting alerts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.status import alarm_signal, is_high, metric_threshold
from depotwatch.operators.as_of import as_of_join
from depotwatch.operators.clipping import sigma_clip
from depotwatch.operators.medians import compute_percentiles
from depotwatch.operators.own_limits import OwnLimits, limit_periods
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_complete_readings,
    get_points_for_timeline,
)
from depotwatch.operators.timeline import apply_per_series, last_known
from depotwatch.scratch import Scratch, fresh_path, materialize
from depotwatch.sinks.merge_table import MergeTable
from depotwatch.sources.tables import LIMIT_CHANGES, READINGS


def compare_thresholds(
    readings: DataFrame, max_offset: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute alerts, alerting warehouses and alert share per threshold within ``max_offset`` of the current one."""
    reading = F.col("reading")
    current_threshold = metric_threshold(rules)
    # Clamping to the candidate range preserves the counts and leaves few rows per sensor to compare with each threshold.
    clamped = F.least(
        F.greatest(reading, current_threshold - max_offset),
        current_threshold + max_offset + 1,
    )
    histogram = (
        readings.filter(F.col("metric").isin(rules.metrics) & reading.isNotNull())
        .groupBy(*SERIES_KEYS, clamped.alias("reading"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "is_peak", reading == F.max(reading).over(Window.partitionBy(*SERIES_KEYS))
        )
        .groupBy("metric", reading)
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.when(F.col("is_peak"), F.col("warehouse_id"))).alias("peaks"),
        )
    )
    metrics = readings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(rules.metrics)).alias("metric")
    )
    is_above_threshold = reading > F.col("threshold")
    alert_count, warehouse_count = (
        F.sum(F.when(is_above_threshold, F.col(name)).otherwise(0))
        for name in ("copies", "peaks")
    )
    alert_share = alert_count / F.sum("copies")
    return (
        histogram.unionByName(metrics, allowMissingColumns=True)
        .withColumn(
            "threshold",
            F.explode(
                F.sequence(
                    current_threshold - max_offset, current_threshold + max_offset
                )
            ),
        )
        .groupBy("metric", "threshold")
        .agg(
            alert_count.alias("alerts"),
            warehouse_count.alias("alerting_warehouses"),
            alert_share.alias("alert_share"),
        )
    )


def threshold_what_if(
    spark: SparkSession,
    data_dir: str,
    max_offset: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how many alerts and alerting warehouses each candidate threshold would have produced."""
    return compare_thresholds(READINGS.read(spark, data_dir), max_offset, rules)


def compare_hysteresis_margins(
    readings: DataFrame, margins: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count high points and alarms per metric and hysteresis margin.

    An alarm clears only once the reading falls below the threshold by the margin.
    """
    prior_alarm_states = {
        f"was_on_{i}": last_known(alarm_signal(rules, margin))
        for i, margin in enumerate(margins)
    }
    scenarios = [
        F.struct(
            F.lit(margin).alias("margin"),
            F.count("*").alias("high_points"),
            (F.count("*") - F.count_if(name)).alias("alarms"),
        )
        for margin, name in zip(margins, prior_alarm_states, strict=True)
    ]
    return (
        apply_per_series(
            readings,
            SERIES_KEYS,
            lambda df, timeline: timeline.scan(
                get_points_for_timeline(timeline, df), **prior_alarm_states
            ),
        )
        .filter(is_high(rules))
        .groupBy("metric")
        .agg(F.array(*scenarios).alias("outcomes"))
        .select("metric", F.inline("outcomes"))
    )


def alarm_margin_what_if(
    spark: SparkSession,
    data_dir: str,
    margins: Sequence[int] = (0, 1, 2, 3, 5, 8),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how many alarms each hysteresis margin would have raised, to help choose one that prevents flapping."""
    return compare_hysteresis_margins(READINGS.read(spark, data_dir), margins, rules)


def measure_reading_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the reading count and exact percentiles for each sensor.

    A sensor's values have low cardinality, so counting each value is cheaper than building a sketch.
    """
    return compute_percentiles(
        readings, SERIES_KEYS, "reading", percentiles
    ).withColumnRenamed("size", "readings")


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's median and upper percentiles as a basis for custom limits."""
    return measure_reading_quantiles(READINGS.read(spark, data_dir))


def compute_clipped_baselines(readings: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterative clipping at ``sigmas`` standard deviations."""
    clipped = sigma_clip(
        readings.dropna(subset=["warehouse_id", "reading"]),
        SERIES_KEYS,
        "reading",
        sigmas,
    )
    return clipped.withColumnsRenamed(
        {"mean": "baseline_mean", "deviation": "baseline_sd"}
    )


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's baseline mean and standard deviation after iteratively removing outliers."""
    return compute_clipped_baselines(READINGS.read(spark, data_dir))


def period_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the merge table of limit validity periods.

    Versions of a period resolve to the latest change and the earliest ``valid_until``, as periods are never extended.
    """

    def resolve_versions(periods: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct("entered_at", "change_id", "max_allowed")).alias(
            "winner"
        )
        merged = periods.groupBy(*SERIES_KEYS, "valid_from").agg(
            latest_change, F.min("valid_until").alias("valid_until")
        )
        return merged.select("*", "winner.*")

    return MergeTable(
        spark, path, f"{LIMIT_CHANGES.schema}, valid_until TIMESTAMP", resolve_versions
    )


def merge_changes(table: MergeTable, changes: DataFrame) -> None:
    """Upsert a batch of limit changes into a ``period_table``, writing only new, closed or corrected periods."""
    with Scratch(changes.sparkSession) as scratch:
        existing_periods = scratch.save(
            table.stored().join(changes, SERIES_KEYS, "left_semi")
        )
        periods = limit_periods(
            existing_periods.drop("valid_until").unionByName(changes)
        )
        table.merge(
            periods.select(*existing_periods.columns).subtract(existing_periods)
        )


def limit_periods_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_cutoff: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Upsert limit changes into ``limit_periods`` in two batches, split on ``entered_at``, and return the table."""
    changes = LIMIT_CHANGES.read(spark, data_dir)
    is_first_batch = F.col("entered_at") < batch_cutoff
    table = period_table(spark, f"{out_dir or fresh_path(spark)}/limit_periods")
    for batch in (changes.filter(is_first_batch), changes.filter(~is_first_batch)):
        merge_changes(table, batch)
    return table.read().select(
        *SERIES_KEYS, "valid_from", "valid_until", "max_allowed", "change_id"
    )


def custom_limit_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts for readings that exceed the warehouse limit in effect at their event time."""
    readings = READINGS.read(spark, data_dir).drop("ingest_time")
    return OwnLimits(
        LIMIT_CHANGES.read(spark, data_dir), Scratch(spark), rules
    ).exceeded_by(readings)


def measure_limit_impact(
    readings: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings and alerts for each custom limit that took effect.

    ``muted`` and ``added`` count the alerts suppressed and introduced relative to the default threshold.
    """
    versions = materialize(limit_periods(changes).drop("entered_at"))
    is_above_limit = F.col("reading") > F.col("max_allowed")
    count_exprs = {
        "readings": F.count("*"),
        "alerts": F.count_if(is_above_limit),
        "muted": F.count_if(is_high(rules) & ~is_above_limit),
        "added": F.count_if(is_above_limit & ~is_high(rules)),
    }
    impact_counts = (
        as_of_join(filter_complete_readings(readings), versions, SERIES_KEYS)
        .groupBy("change_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    limits = versions.dropna(subset="max_allowed").drop("valid_until")
    return limits.join(impact_counts, "change_id", "left").fillna(0, list(count_exprs))


def limit_change_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the impact of each custom warehouse limit, to identify those that mask problems or only add alert noise."""
    return measure_limit_impact(
        READINGS.read(spark, data_dir), LIMIT_CHANGES.read(spark, data_dir), rules
    )

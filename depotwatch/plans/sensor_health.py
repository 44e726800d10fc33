"""Sensor health checks: stuck values, distribution drift, outages, duplicates and clock drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    bucket,
    elapsed_micros,
    to_micros,
    shift,
)
from depotwatch.functions.moments import exact_slope
from depotwatch.functions.status import metric_threshold
from depotwatch.operators.medians import compute_median_bounds
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_keyed_readings,
    filter_plausible_readings,
    get_points_for_timeline,
    union_all,
)
from depotwatch.operators.skew import (
    count_groups,
    salt_join_inputs,
    repartition_for_size,
)
from depotwatch.operators.timeline import (
    Timeline,
    apply_per_series,
    following,
    previous,
    sum_before,
)
from depotwatch.plans.pairs import measure_coverage
from depotwatch.scratch import materialize
from depotwatch.sources.tables import READINGS
from depotwatch.sources.topics import read_recorded_readings

# If event time and ingest time differ by more than this, the sensor's clock is assumed to have been reset.
_RESET_CLOCK_ERROR = 365 * DAY


def find_stuck_runs(
    readings: DataFrame,
    min_points: int = 8,
    min_duration: timedelta = timedelta(hours=8),
) -> DataFrame:
    """Find runs of at least ``min_points`` points and ``min_duration`` in which a sensor repeated one value.

    Only each run's first and last point are kept. They become adjacent, and their row numbers give the run length.
    """
    reading = F.col("reading")
    is_run_start = ~reading.eqNullSafe(F.col("before"))
    is_run_end = ~reading.eqNullSafe(F.col("after"))

    def find_runs(df: DataFrame, timeline: Timeline) -> DataFrame:
        scan_exprs = {
            "before": previous(reading),
            "after": following(reading),
            "number": sum_before(F.lit(1)),
        }
        boundaries = timeline.scan(
            get_points_for_timeline(timeline, df), **scan_exprs
        ).filter(is_run_start != is_run_end)
        return timeline.scan(
            boundaries,
            started_at=previous("event_time"),
            first_number=previous("number"),
        ).filter(is_run_end)

    run_length = F.col("number") - F.col("first_number") + 1
    return (
        apply_per_series(readings, SERIES_KEYS, find_runs)
        .filter(
            (run_length >= min_points)
            & (elapsed_micros("started_at", "event_time") >= to_micros(min_duration))
        )
        .select(
            *SERIES_KEYS,
            "started_at",
            F.col("event_time").alias("ended_at"),
            reading,
            run_length.alias("points"),
        )
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that repeat one value for hours."""
    return find_stuck_runs(READINGS.read(spark, data_dir))


def find_outages(
    readings: DataFrame, missed_polls: int = 4, min_minutes: int = 30
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` that exceed ``missed_polls`` times the sensor's ``usual_minutes``.

    Gaps are measured between the minute buckets in which a sensor reported, so repeated responses to a poll count
    roughly once, and the window holds one row per minute regardless of volume. Late readings are always included.
    ``clock_reset`` flags a gap that contains, boundaries included, the event or ingest time of a reading from a
    reset clock: the sensor may have been working but reporting wrong timestamps.
    """
    sensor_window = Window.partitionBy(*SERIES_KEYS)
    event_time = F.col("event_time")
    gap_minutes = F.col("minutes")
    minute_window = sensor_window.orderBy("minute")
    is_reset = F.abs(elapsed_micros(event_time, "ingest_time")) > _RESET_CLOCK_ERROR
    # A reading from a reset clock also emits a marker row at its ingest time.
    markers = F.posexplode(
        F.when(is_reset, F.array(event_time, "ingest_time")).otherwise(
            F.array(event_time)
        )
    )
    reported_time = F.when(F.col("mark") == 0, event_time)
    return (
        filter_keyed_readings(readings)
        .select("*", markers.alias("mark", "marked_at"))
        .groupBy(*SERIES_KEYS, bucket("marked_at", MINUTE).alias("minute"))
        .agg(
            F.min(reported_time).alias("first"),
            F.max(reported_time).alias("last_seen"),
            F.count_if(is_reset).alias("resets"),
        )
        .withColumn("resets_so_far", F.sum("resets").over(minute_window))
        .dropna(subset="first")
        .withColumn("resumed_at", F.lead("first").over(minute_window))
        .withColumn("minutes", F.lead("minute").over(minute_window) - F.col("minute"))
        .withColumn(
            "clock_reset",
            F.lead("resets_so_far").over(minute_window)
            > F.col("resets_so_far") - F.col("resets"),
        )
        .withColumn("usual_minutes", F.median(gap_minutes).over(sensor_window))
        .filter(
            (gap_minutes >= min_minutes)
            & (gap_minutes > missed_polls * F.col("usual_minutes"))
        )
        .select(
            *SERIES_KEYS,
            "last_seen",
            "resumed_at",
            gap_minutes,
            "usual_minutes",
            "clock_reset",
        )
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each sensor's readings that are long relative to its polling interval."""
    return find_outages(READINGS.read(spark, data_dir))


def compare_distributions(
    stored: DataFrame, live: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Measure drift from ``stored`` to ``live`` per sensor with at least ``min_readings`` plausible readings in each.

    ``distance`` is the Kolmogorov-Smirnov statistic: 0 for identical distributions and 1 for no overlap. It is
    computed from value counts.
    """
    sources = {"stored": stored, "live": live}
    sensor_window = Window.partitionBy(*SERIES_KEYS)
    combined = union_all(
        filter_plausible_readings(df).select(
            *SERIES_KEYS, "reading", F.lit(source).alias("side")
        )
        for source, df in sources.items()
    )
    stored_cdf, live_cdf = (
        F.try_divide(
            F.sum(source).over(sensor_window.orderBy("reading")),
            F.sum(source).over(sensor_window),
        )
        for source in sources
    )
    stored_mean, live_mean = (
        F.try_divide(F.sum(F.col(source) * F.col("reading")), F.sum(source))
        for source in sources
    )
    return (
        combined.groupBy(*SERIES_KEYS, "reading")
        .agg(*(F.count_if(F.col("side") == source).alias(source) for source in sources))
        .withColumn("gap", F.abs(live_cdf - stored_cdf))
        .groupBy(*SERIES_KEYS)
        .agg(
            *(F.sum(source).alias(f"{source}_readings") for source in sources),
            (live_mean - stored_mean).alias("mean_shift"),
            F.max("gap").alias("distance"),
        )
        .filter(F.least("stored_readings", "live_readings") >= min_readings)
    )


def live_distribution_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show which sensors' live values have drifted from their history, so baselines and models need refreshing."""
    return compare_distributions(
        READINGS.read(spark, data_dir), read_recorded_readings(spark, data_dir, rules)
    )


def count_duplicates(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each sensor's ``measurements``, one per event time, and their duplicates by cause.

    A row is ``reloaded`` if it repeats an existing id, and ``resent`` if it has a new id for an existing event time.
    A measurement is ``conflicting`` if its versions differ in value, and ``disputed`` if only some of them exceed
    the alert threshold.
    """
    min_reading = F.col("lowest")
    max_reading = F.col("highest")
    threshold = metric_threshold(rules)
    return (
        filter_keyed_readings(readings)
        .groupBy(*SERIES_KEYS, "event_time")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("reading_id").alias("versions"),
            F.min("reading").alias("lowest"),
            F.max("reading").alias("highest"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("measurements"),
            F.sum(F.col("rows") - F.col("versions")).alias("reloaded"),
            F.sum(F.col("versions") - 1).alias("resent"),
            F.count_if(min_reading < max_reading).alias("conflicting"),
            F.count_if((min_reading <= threshold) & (max_reading > threshold)).alias(
                "disputed"
            ),
        )
    )


def resend_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show which sensors send duplicate readings, and how often the versions disagree about an alert."""
    return count_duplicates(READINGS.read(spark, data_dir), rules)


def _with_arrival_day(readings: DataFrame) -> DataFrame:
    return filter_keyed_readings(readings).withColumn("day", bucket("ingest_time", DAY))


def _daily_delays(readings: DataFrame, min_rows: int) -> DataFrame:
    """Return the lower and upper median delay per sensor and ingest ``day``. Medians are robust to late readings."""
    delays = _with_arrival_day(readings).withColumn(
        "delay", elapsed_micros("event_time", "ingest_time")
    )
    return compute_median_bounds(delays, [*SERIES_KEYS, "day"], "delay").filter(
        F.col("size") >= min_rows
    )


def estimate_clock_drift(
    readings: DataFrame, min_daily_rows: int = 10, min_days: int = 3
) -> DataFrame:
    """Compute the median and the per-day slope of each sensor's daily median ingest delays."""
    twice_median = F.col("lower") + F.col("upper")
    return (
        _daily_delays(readings, min_daily_rows)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("days_used"),
            (F.median(twice_median) / (2 * SECOND)).alias("typical_delay_seconds"),
            (exact_slope(twice_median, F.col("day")) / (2 * SECOND)).alias(
                "drift_seconds_per_day"
            ),
        )
        .filter(F.col("days_used") >= min_days)
    )


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor clock's lag and drift, since drifting clocks break pairing."""
    return estimate_clock_drift(READINGS.read(spark, data_dir))


def correct_clocks(readings: DataFrame, min_daily_rows: int = 10) -> DataFrame:
    """Return the keyed readings with ``event_time`` shifted by the sensor's lower median delay on the ingest day.

    This aligns all sensors with the ingestion clock. Days with fewer than ``min_daily_rows`` readings are unchanged.
    """
    join_keys = [*SERIES_KEYS, "day"]
    # Materialize so that Spark has size statistics and can avoid sorting the readings when there are few corrections.
    corrections = materialize(
        _daily_delays(readings, min_daily_rows).select(*join_keys, "lower")
    )
    dated_readings = _with_arrival_day(readings)
    group_sizes = count_groups(dated_readings, join_keys)
    dated_readings, corrections, salt_cols = salt_join_inputs(
        dated_readings, corrections, group_sizes.is_crowded
    )
    joined = repartition_for_size(
        dated_readings, [*join_keys, *salt_cols], group_sizes.rows
    ).join(corrections, [*join_keys, *salt_cols], "left")
    return joined.withColumn(
        "event_time", shift("event_time", F.coalesce("lower", F.lit(0)))
    ).select(*readings.columns)


def clock_correction_what_if(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count unpaired readings per warehouse, with and without clock correction."""
    readings = READINGS.read(spark, data_dir)
    group_sizes = count_groups(filter_keyed_readings(readings), ["warehouse_id"])
    coverage = union_all(
        measure_coverage(df, rules, group_sizes).withColumn(
            "is_corrected", F.lit(is_corrected)
        )
        for is_corrected, df in ((False, readings), (True, correct_clocks(readings)))
    )
    is_corrected = F.col("is_corrected")
    return coverage.groupBy("warehouse_id").agg(
        F.sum(F.when(~is_corrected, F.col("readings"))).alias("readings"),
        F.sum(F.when(~is_corrected, F.col("unpaired"))).alias("unpaired"),
        F.sum(F.when(is_corrected, F.col("unpaired"))).alias("unpaired_if_corrected"),
    )

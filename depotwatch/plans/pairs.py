"""Analyses of historical temperature-humidity pairs: counts, critical episodes and coverage gaps."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import SECOND, elapsed_micros, to_micros, utc_date
from depotwatch.functions.status import (
    is_from_sensor,
    is_high,
    exceeds_threshold,
    sensor_reading,
    classify_state,
)
from depotwatch.operators.busy_sensors import sized_for_readings
from depotwatch.operators.interval_join import own_bin, partner_bins
from depotwatch.operators.pair_counts import (
    annotate_instants,
    pairing_vicinity,
    pairs_ending_here,
)
from depotwatch.operators.pairing import by_sensor, pair_readings
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_complete_readings,
    filter_keyed_readings,
)
from depotwatch.operators.sessions import sessionize
from depotwatch.operators.skew import GroupSizes, apply_by_group_size
from depotwatch.operators.vicinity import Vicinity
from depotwatch.scratch import materialize
from depotwatch.sources.tables import READINGS


def find_masked_pairs(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return pairs with a null value, labelled by whether the other value exceeds its threshold.

    Only readings in the time bins around a null value are joined, and complete pairs are never generated.
    """
    is_missing = F.col("reading").isNull()
    readings = filter_keyed_readings(readings).select(
        *SERIES_KEYS, "event_time", "reading"
    )
    candidate_bin = F.explode(partner_bins("event_time", rules.tolerance)).alias("bin")
    # Materialize so that Spark has size statistics and can avoid shuffling the readings when few values are null.
    bins = materialize(
        readings.filter(is_missing).select("warehouse_id", candidate_bin).distinct()
    )
    binned = readings.withColumn("bin", own_bin("event_time", rules.tolerance))
    candidates = materialize(
        binned.join(bins, ["warehouse_id", "bin"], "left_semi").drop("bin")
    )

    (temperatures, humidities), rules = by_sensor(
        candidates, rules
    ), sized_for_readings(candidates, rules)
    pairs = pair_readings(
        temperatures.filter(is_missing).hint("merge"), humidities, rules
    ).unionByName(
        pair_readings(
            temperatures.filter(~is_missing).hint("merge"),
            humidities.filter(is_missing),
            rules,
        )
    )
    finding = (
        F.when(F.col("temperature") > rules.temperature.threshold, "hidden_heat")
        .when(F.col("humidity") > rules.humidity.threshold, "hidden_damp")
        .otherwise("unknown")
    )
    return pairs.select(
        "warehouse_id",
        "temperature",
        "humidity",
        "event_time",
        finding.alias("finding"),
    )


def masked_alert_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs that the report classifies as safe only because a value is missing."""
    return find_masked_pairs(READINGS.read(spark, data_dir), rules)


def compare_tolerances(
    readings: DataFrame, seconds: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the pairs and each metric's paired readings for every tolerance in a single pass."""
    vicinity = Vicinity(["warehouse_id"], max(seconds) * SECOND)
    predicates = dict(
        temperatures=is_from_sensor(rules.temperature),
        humidities=is_from_sensor(rules.humidity),
    )
    window_counts, outcomes = {}, []
    for tolerance in seconds:
        for count_col in ("temperatures", "humidities"):
            window_counts[f"{count_col}_{tolerance}"] = vicinity.total(
                count_col, -tolerance * SECOND, tolerance * SECOND
            )
        count_exprs = {
            "pairs": F.col("temperatures") * F.col(f"humidities_{tolerance}"),
            "paired_temperatures": F.when(
                F.col(f"humidities_{tolerance}") > 0, F.col("temperatures")
            ),
            "paired_humidities": F.when(
                F.col(f"temperatures_{tolerance}") > 0, F.col("humidities")
            ),
        }
        totals = (
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in count_exprs.items()
        )
        outcomes.append(F.struct(F.lit(tolerance).alias("tolerance_seconds"), *totals))
    timestamp_counts = annotate_instants(readings, vicinity, predicates, window_counts)
    return timestamp_counts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def tolerance_what_if(
    spark: SparkSession,
    data_dir: str,
    seconds: Sequence[int] = (0, 1, 2, 5, 10, 30, 60),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Show how the pairing tolerance affects the number of pairs and paired readings."""
    return compare_tolerances(READINGS.read(spark, data_dir), seconds, rules)


def count_daily_statuses(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pairs by status per warehouse and day. As in the report, a pair with a null value counts as safe."""
    vicinity = pairing_vicinity(rules)
    predicates = dict(
        temperatures=is_from_sensor(rules.temperature),
        hot=exceeds_threshold(rules.temperature),
        cool=sensor_reading(rules.temperature) <= rules.temperature.threshold,
        humidities=is_from_sensor(rules.humidity),
        damp=exceeds_threshold(rules.humidity),
        dry=sensor_reading(rules.humidity) <= rules.humidity.threshold,
    )
    pair_types = {
        "pairs": ("temperatures", "humidities"),
        "critical_pairs": ("hot", "damp"),
        "hot_pairs": ("hot", "dry"),
        "humid_pairs": ("cool", "damp"),
    }
    pair_counts = {
        pair_type: pairs_ending_here(vicinity, *count_cols)
        for pair_type, count_cols in pair_types.items()
    }
    return (
        annotate_instants(readings, vicinity, predicates, pair_counts)
        .filter(F.col("pairs") > 0)
        .groupBy("warehouse_id", utc_date("event_time").alias("event_date"))
        .agg(*(F.sum(pair_type).alias(pair_type) for pair_type in pair_types))
        .withColumn(
            "safe_pairs",
            F.col("pairs")
            - F.col("critical_pairs")
            - F.col("hot_pairs")
            - F.col("humid_pairs"),
        )
        .withColumn("critical_share", F.col("critical_pairs") / F.col("pairs"))
        .drop("pairs")
    )


def daily_status_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each warehouse's pairs per day by status."""
    return count_daily_statuses(READINGS.read(spark, data_dir), rules)


def find_critical_episodes(
    readings: DataFrame,
    pause: timedelta = timedelta(minutes=90),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize each warehouse's critical pairs into one row per episode, splitting on gaps longer than ``pause``.

    All pairs of a reading fall in the same episode, so its value is attributed to its first pair.
    """
    if pause < rules.tolerance:
        raise ValueError("pause must be at least the pairing tolerance")
    vicinity = pairing_vicinity(rules)
    event_time = F.col("event_time")
    timestamp_stats = (
        filter_keyed_readings(readings)
        .filter(is_high(rules))
        .groupBy("warehouse_id", event_time)
        .agg(
            F.count_if(is_from_sensor(rules.temperature)).alias("hot"),
            F.count_if(is_from_sensor(rules.humidity)).alias("damp"),
            F.max(sensor_reading(rules.temperature)).alias("peak_temperature"),
            F.max(sensor_reading(rules.humidity)).alias("peak_humidity"),
        )
    )
    next_hot_time, next_damp_time = (
        vicinity.first(F.when(F.col(name) > 0, event_time), 1)
        for name in ("hot", "damp")
    )
    annotated = vicinity.annotate(
        timestamp_stats,
        critical_pairs=pairs_ending_here(vicinity, "hot", "damp"),
        next_partner=F.when(F.col("hot") > 0, next_damp_time).otherwise(next_hot_time),
    )
    first_pair_time = F.when(F.col("critical_pairs") > 0, event_time).when(
        elapsed_micros(event_time, "next_partner") <= vicinity.reach,
        F.col("next_partner"),
    )
    paired = annotated.withColumn("event_time", first_pair_time).filter(
        event_time.isNotNull()
    )
    peak_cols = ["peak_temperature", "peak_humidity"]
    return sessionize(
        paired,
        ["warehouse_id"],
        to_micros(pause),
        sums=["critical_pairs"],
        maxima=peak_cols,
    )


def critical_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate critical pairs into episodes per warehouse, with start time, end time and peak values."""
    return find_critical_episodes(READINGS.read(spark, data_dir), rules=rules)


def match_nearest_humidity(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each distinct temperature reading to the humidity nearest in time, if any is within the tolerance.

    Ties are broken by earlier event time, then by lower id. A skewed warehouse can have any number of temperatures
    at one timestamp, so its matches are computed once per timestamp and joined back.
    """
    join_keys = ["warehouse_id", "event_time"]
    temperature_cols = ["temperature_id", "temperature"]
    metric_exprs = {}
    for metric, sensor in (
        ("temperature", rules.temperature),
        ("humidity", rules.humidity),
    ):
        metric_exprs |= {
            f"{metric}_id": F.when(is_from_sensor(sensor), F.col("reading_id")),
            metric: sensor_reading(sensor),
        }

    def match_per_reading(df: DataFrame) -> DataFrame:
        return _nearest_humidity(df, [*join_keys, *temperature_cols], rules)

    def match_per_timestamp(df: DataFrame, size: int) -> DataFrame:
        matches = _nearest_humidity(df, join_keys, rules, size)
        return (
            df.select(*join_keys, *temperature_cols)
            .dropna()
            .distinct()
            .join(matches, join_keys)
        )

    matched = apply_by_group_size(
        filter_complete_readings(readings).withColumns(metric_exprs),
        ["warehouse_id"],
        match_per_reading,
        match_per_timestamp,
    )
    state = classify_state(rules).alias("state")
    return matched.select(
        "temperature_id", *join_keys, "temperature", "humidity_id", "humidity", state
    )


def _nearest_humidity(
    df: DataFrame, keys: Sequence[str], rules: Rules, size: int = 0
) -> DataFrame:
    """Return the distinct ``keys`` of the temperature rows, each with the nearest ``humidity_id`` and ``humidity``."""
    vicinity = replace(pairing_vicinity(rules), size=size)
    grouped = df.groupBy(*keys).agg(
        F.min("humidity_id").alias("humidity_id"),
        F.min_by("humidity", "humidity_id").alias("humidity"),
        F.bool_or(is_from_sensor(rules.temperature)).alias("has_temperature"),
    )
    candidate = F.when(
        F.col("humidity_id").isNotNull(),
        F.struct("event_time", "humidity_id", "humidity"),
    )
    annotated = vicinity.annotate(
        grouped, earlier=vicinity.last(candidate, 0), later=vicinity.first(candidate, 1)
    ).filter("has_temperature")
    prev_gap = elapsed_micros("earlier.event_time", "event_time")
    next_gap = elapsed_micros("event_time", "later.event_time")
    tolerance = F.lit(vicinity.reach)
    nearest = F.when(prev_gap <= F.least(next_gap, tolerance), F.col("earlier")).when(
        next_gap <= tolerance, F.col("later")
    )
    return annotated.select(
        *keys, *(nearest[name].alias(name) for name in ("humidity_id", "humidity"))
    )


def nearest_humidity_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign one status per temperature reading, using the nearest humidity, instead of one per pair."""
    return match_nearest_humidity(READINGS.read(spark, data_dir), rules)


def measure_coverage(
    readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Count total, unpaired and unpaired above-threshold readings per sensor and day.

    Passing precomputed ``group_sizes`` for the warehouses saves a scan of the readings.
    """
    vicinity = pairing_vicinity(rules)
    predicates = dict(
        temperatures=is_from_sensor(rules.temperature),
        high_temperatures=exceeds_threshold(rules.temperature),
        humidities=is_from_sensor(rules.humidity),
        high_humidities=exceeds_threshold(rules.humidity),
    )
    sides = (rules.temperature, "temperatures", "humidities"), (
        rules.humidity,
        "humidities",
        "temperatures",
    )
    window_counts = {
        f"{name}_near": vicinity.total(name, -vicinity.reach, vicinity.reach)
        for name in ("temperatures", "humidities")
    }
    metric_structs = [
        F.struct(
            F.lit(sensor.metric).alias("metric"),
            F.col(count_col).alias("readings"),
            F.when(F.col(f"{other_col}_near") == 0, F.col(count_col))
            .otherwise(0)
            .alias("unpaired"),
            F.when(F.col(f"{other_col}_near") == 0, F.col(f"high_{count_col}"))
            .otherwise(0)
            .alias("unpaired_high"),
        )
        for sensor, count_col, other_col in sides
    ]
    return (
        annotate_instants(readings, vicinity, predicates, window_counts, group_sizes)
        .select("warehouse_id", "event_time", F.inline(F.array(*metric_structs)))
        .filter(F.col("readings") > 0)
        .groupBy(*SERIES_KEYS, utc_date("event_time").alias("event_date"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("readings", "unpaired", "unpaired_high")
            )
        )
    )


def pairing_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the report's coverage gaps: unpaired readings, especially those above the threshold."""
    return measure_coverage(READINGS.read(spark, data_dir), rules)

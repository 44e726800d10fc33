"""Temperature and humidity exposure of inventory lots during storage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import HOUR, bucket, bucket_start
from depotwatch.functions.status import (
    is_from_sensor,
    is_high,
    exceeds_threshold,
    sensor_reading,
)
from depotwatch.operators.pair_counts import (
    pairing_vicinity,
    pairs_ending_here,
    tally_instants,
)
from depotwatch.operators.readings import (
    filter_complete_readings,
    filter_plausible_readings,
)
from depotwatch.operators.skew import repartition_and_join
from depotwatch.operators.spans import aggregate_spans, count_overlapping
from depotwatch.plans.excursions import find_alert_episodes
from depotwatch.scratch import materialize
from depotwatch.sources.tables import LOTS, READINGS

_ZERO_CELSIUS = 273.15
# Magnus formula coefficients for vapour pressure over water; the second is in degrees Celsius.
_MAGNUS_SLOPE, _MAGNUS_DEGREES = 17.62, 243.12


def lots_to_spans(lots: DataFrame) -> DataFrame:
    """Convert each lot's storage period to a time span."""
    return lots.selectExpr(
        "lot_id",
        "warehouse_id",
        "stored_from AS span_start",
        "stored_until AS span_end",
    )


def measure_exposure(
    lots: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute reading counts, alert counts and peak values for each lot's warehouse over its storage period."""
    count_cols = {
        "readings": F.lit(1),
        "temperature_alerts": exceeds_threshold(rules.temperature).cast("int"),
        "humidity_alerts": exceeds_threshold(rules.humidity).cast("int"),
    }
    peak_cols = {
        "peak_temperature": sensor_reading(rules.temperature),
        "peak_humidity": sensor_reading(rules.humidity),
    }
    events = filter_complete_readings(readings).withColumns(count_cols | peak_cols)
    lot_stats = aggregate_spans(
        lots_to_spans(lots),
        events,
        "warehouse_id",
        "lot_id",
        list(count_cols),
        list(peak_cols),
    )
    return repartition_and_join(
        lots.select("lot_id"), lot_stats, ["lot_id"], 2 * lots.count(), "left"
    ).fillna(0, list(count_cols))


def lot_exposure(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each lot's temperature and humidity exposure during storage."""
    return measure_exposure(
        LOTS.read(spark, data_dir), READINGS.read(spark, data_dir), rules
    )


def measure_kinetic_temperature(
    lots: DataFrame,
    readings: DataFrame,
    activation_kelvins: float = 10_000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the arithmetic mean and mean kinetic temperature for each lot with plausible temperature readings.

    Mean kinetic temperature (Haynes, 1971) is the constant temperature that would cause the same degradation. Goods
    degrade exponentially faster with heat, so the arithmetic mean understates the effect of short peaks.
    ``activation_kelvins`` is the activation energy divided by the gas constant.
    """
    reading = F.col("reading")
    terms = {
        "readings": F.lit(1),
        "degrees": reading,
        "ageing": F.exp(-activation_kelvins / (reading + _ZERO_CELSIUS)),
    }
    events = filter_plausible_readings(readings).filter(
        is_from_sensor(rules.temperature)
    )
    lot_stats = aggregate_spans(
        lots_to_spans(lots), events, "warehouse_id", "lot_id", list(terms), terms=terms
    )
    return lot_stats.filter(F.col("readings") > 0).select(
        "lot_id",
        "readings",
        (F.col("degrees") / F.col("readings")).alias("mean_temperature"),
        (
            -activation_kelvins / F.log(F.col("ageing") / F.col("readings"))
            - _ZERO_CELSIUS
        ).alias("kinetic_temperature"),
    )


def lot_kinetic_temperature(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each lot's mean kinetic temperature during storage, the standard measure for assessing shelf life."""
    return measure_kinetic_temperature(
        LOTS.read(spark, data_dir), READINGS.read(spark, data_dir), rules=rules
    )


def find_recalls(
    lots: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return lots whose warehouse had critical pairs during storage, with the pair count and first and last times."""
    pairing_window = pairing_vicinity(rules)
    time_cols = ["first_critical_at", "last_critical_at"]
    high_counts = tally_instants(
        readings.filter(is_high(rules)),
        hot=is_from_sensor(rules.temperature),
        damp=is_from_sensor(rules.humidity),
    )
    critical_counts = pairing_window.annotate(
        high_counts, critical_pairs=pairs_ending_here(pairing_window, "hot", "damp")
    ).filter("critical_pairs > 0")
    events = materialize(critical_counts.drop("hot", "damp")).withColumns(
        dict.fromkeys(time_cols, F.col("event_time"))
    )
    lot_stats = aggregate_spans(
        lots_to_spans(lots),
        events,
        "warehouse_id",
        "lot_id",
        sums=["critical_pairs"],
        minima=time_cols[:1],
        maxima=time_cols[1:],
    )
    recalled_lots = lots.join(lot_stats.filter("critical_pairs > 0"), "lot_id")
    return recalled_lots.select(
        "lot_id", "warehouse_id", "goods_type", "critical_pairs", *time_cols
    )


def lot_recall_list(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the lots that were in storage when the status report flagged their warehouse as critical."""
    return find_recalls(
        LOTS.read(spark, data_dir), READINGS.read(spark, data_dir), rules
    )


def count_stock_at_risk(episodes: DataFrame, lots: DataFrame) -> DataFrame:
    """Count the ``lots`` whose storage period overlaps each excursion, omitting excursions with none."""
    periods = materialize(
        episodes.select("warehouse_id", "metric", "started_at", "last_high_at", "peak")
    )
    overlap_counts = count_overlapping(
        periods,
        lots_to_spans(lots),
        "warehouse_id",
        "started_at",
        "last_high_at",
        "lots",
    )
    return overlap_counts.filter("lots > 0")


def stock_at_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the number of lots affected by each excursion, so those affecting the most can be investigated first."""
    return count_stock_at_risk(
        find_alert_episodes(READINGS.read(spark, data_dir), rules),
        LOTS.read(spark, data_dir),
    )


def find_condensation(
    readings: DataFrame, lookback_hours: int = 24, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``dew_point`` per warehouse and hour, and flag hours where it exceeds the goods' temperature.

    Goods warm slowly, so their temperature is estimated as the mean hourly temperature over the preceding
    ``lookback_hours``. Hours missing either metric are omitted.
    """
    temperature = F.col("temperature")
    humidity = sensor_reading(rules.humidity)
    lookback_window = (
        Window.partitionBy("warehouse_id")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    magnus_gamma = F.log(F.col("humidity") / 100) + _MAGNUS_SLOPE * temperature / (
        _MAGNUS_DEGREES + temperature
    )
    dew_point = _MAGNUS_DEGREES * magnus_gamma / (_MAGNUS_SLOPE - magnus_gamma)
    return (
        filter_plausible_readings(readings)
        .groupBy("warehouse_id", bucket("event_time", HOUR).alias("hour"))
        .agg(
            F.avg(sensor_reading(rules.temperature)).alias("temperature"),
            F.avg(F.when(humidity.between(1, 100), humidity)).alias("humidity"),
        )
        .withColumn("goods_temperature", F.avg(temperature).over(lookback_window))
        .dropna(subset=["temperature", "humidity"])
        .select(
            "warehouse_id",
            bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            dew_point.alias("dew_point"),
            "goods_temperature",
            F.coalesce(dew_point > F.col("goods_temperature"), F.lit(False)).alias(
                "at_risk"
            ),
        )
    )


def condensation_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag the hours in which water can condense on goods that are cooler than the air."""
    return find_condensation(READINGS.read(spark, data_dir), rules=rules)

"""Risk models for imminent warehouse temperature breaches and for damage to stored lots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import HOUR, elapsed_micros
from depotwatch.functions.status import (
    is_from_sensor,
    exceeds_threshold,
    sensor_reading,
)
from depotwatch.models import DEFAULT_CUTOFF
from depotwatch.models.cycles import (
    fit_daily_profiles,
    to_epoch_hour,
    hour_start,
    hourly_means,
    baseline_at_hour,
)
from depotwatch.models.logistic import sigmoid, fit_logistic_regression, fit_per_group
from depotwatch.operators.readings import filter_plausible_readings
from depotwatch.operators.skew import (
    find_skewed_keys,
    salt_join_inputs,
    repartition_and_join,
)
from depotwatch.operators.spans import aggregate_spans
from depotwatch.plans.goods import lots_to_spans
from depotwatch.scratch import Scratch, materialize
from depotwatch.sources.tables import LOTS, READINGS

# Temperature differences are clamped to this many degrees, since larger ones add no predictive value.
_MAX_DEGREES = 15.0
# Within this many degrees the daily cycle alone can cross the threshold, so the log-odds get a separate slope.
_NEAR_THRESHOLD_DEGREES = 4.0


def predict_breach_risk(
    readings: DataFrame,
    cutoff: datetime,
    hours_ahead: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the risk of an alert within ``hours_ahead`` for each warehouse and alert-free hour from ``cutoff``.

    Features cover the hour's margin to the threshold, the recent temperature trend and the warehouse's
    baseline for the upcoming hours. They use no data from after the hour being scored.
    """
    cutoff_hour = to_epoch_hour(cutoff)
    hour = F.col("hour")
    threshold = rules.temperature.threshold
    scratch = Scratch(readings.sparkSession)
    hour_window = Window.partitionBy("warehouse_id").orderBy(hour)
    hourly_stats = scratch.save(hourly_means(readings, rules.temperature))
    mean = F.col("mean")
    trailing_day_window = hour_window.rangeBetween(-24, 0)
    baseline_peak = F.array_max(
        F.array(
            *(baseline_at_hour(hour + offset) for offset in range(1, hours_ahead + 1))
        )
    )
    features = {
        "mean_margin": _clamp_degrees(mean - threshold),
        "peak_margin": _clamp_degrees(F.col("peak") - threshold),
        "usual_margin": _clamp_degrees(baseline_peak - threshold),
        "usual_rise": _clamp_degrees(baseline_peak - baseline_at_hour(hour)),
        "recent_rise": _clamp_degrees(
            mean - F.avg(mean).over(hour_window.rangeBetween(-2, -1))
        ),
        "warm_spell": _clamp_degrees(
            F.avg(F.least(mean, F.lit(threshold)) - baseline_at_hour(hour)).over(
                trailing_day_window
            )
        ),
        "recent_breaches": F.avg((F.col("peak") > threshold).cast("double")).over(
            trailing_day_window
        ),
        "chances": F.log(F.avg("readings").over(trailing_day_window)),
    }
    will_breach = F.coalesce(
        F.max("peak").over(hour_window.rangeBetween(1, hours_ahead)) > threshold,
        F.lit(False),
    )
    examples = scratch.save(
        hourly_stats.join(
            fit_daily_profiles(hourly_stats.filter(hour < cutoff_hour)),
            "warehouse_id",
            "left",
        )
        .withColumns({**features, "breaches": will_breach})
        .filter(F.col("peak") <= threshold)
        .select("warehouse_id", hour, "breaches", *features)
    )
    threshold_proximity = F.greatest(
        F.col("mean_margin") + F.col("usual_rise") + _NEAR_THRESHOLD_DEGREES, F.lit(0.0)
    )
    log_odds = fit_logistic_regression(
        examples.filter(hour + hours_ahead < cutoff_hour),
        [*map(F.col, features), threshold_proximity],
        F.col("breaches"),
    )
    return examples.filter(hour >= cutoff_hour).select(
        "warehouse_id", hour_start(), sigmoid(log_odds).alias("risk")
    )


def _clamp_degrees(difference: Column) -> Column:
    return F.least(
        F.greatest(F.coalesce(difference, F.lit(0.0)), F.lit(-_MAX_DEGREES)),
        F.lit(_MAX_DEGREES),
    )


def breach_early_warning(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which warehouses currently within the threshold will raise a temperature alert within three hours."""
    return predict_breach_risk(READINGS.read(spark, data_dir), cutoff, rules=rules)


def score_lots(
    lots: DataFrame, readings: DataFrame, cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict damage risk for each lot in storage at or after ``cutoff``, training on lots inspected before it.

    Each goods type, however rare, adjusts a global model with its own intercept and heat and humidity coefficients.
    """
    featurized_lots = materialize(_with_exposure_features(lots, readings, rules))
    is_before_cutoff = F.coalesce(F.col("stored_until") < cutoff, F.lit(False))
    inspected_lots = featurized_lots.filter(
        is_before_cutoff & F.col("damaged").isin(0, 1)
    )
    features = [
        F.col(name) for name in featurized_lots.columns if name not in lots.columns
    ]
    global_log_odds = fit_logistic_regression(
        inspected_lots, features, F.col("damaged")
    )

    group_features = [
        F.lit(1.0),
        F.col("heat_dose"),
        F.col("damp_dose"),
        global_log_odds,
    ]
    group_weights = materialize(
        fit_per_group(
            inspected_lots,
            "goods_type",
            global_log_odds,
            group_features,
            F.col("damaged"),
        )
    )
    correction = sum(
        F.col("weights")[i] * feature for i, feature in enumerate(group_features)
    )
    stored_lots = featurized_lots.filter(~is_before_cutoff)
    stored_lots, group_weights, salt_cols = salt_join_inputs(
        stored_lots, group_weights, find_skewed_keys(stored_lots, ["goods_type"])
    )
    risk = sigmoid(global_log_odds + F.coalesce(correction, F.lit(0.0)))
    return stored_lots.join(group_weights, ["goods_type", *salt_cols], "left").select(
        "lot_id", risk.alias("risk")
    )


def _with_exposure_features(
    lots: DataFrame, readings: DataFrame, rules: Rules
) -> DataFrame:
    """Add log-scale features for storage duration, hours above each threshold and cumulative dose above it.

    Exposure is a per-reading average times the storage duration, so it does not depend on the polling frequency.
    """
    sensors_by_hazard = {"heat": rules.temperature, "damp": rules.humidity}
    sum_terms = {}
    for hazard, sensor in sensors_by_hazard.items():
        sum_terms[f"{hazard}_readings"] = is_from_sensor(sensor).cast("int")
        sum_terms[f"{hazard}_hours"] = exceeds_threshold(sensor).cast("int")
        sum_terms[f"{hazard}_dose"] = F.greatest(
            sensor_reading(sensor) - sensor.threshold, F.lit(0)
        )
    events = filter_plausible_readings(readings)
    terms = {**sum_terms, "last_seen": F.col("event_time")}
    exposure = aggregate_spans(
        lots_to_spans(lots),
        events,
        "warehouse_id",
        "lot_id",
        list(sum_terms),
        ["last_seen"],
        terms=terms,
    )

    storage_hours = F.greatest(
        elapsed_micros("stored_from", F.coalesce("stored_until", "last_seen")) / HOUR,
        F.lit(0.0),
    )
    features = [F.log1p(storage_hours).alias("stay")]
    for hazard in sensors_by_hazard:
        num_readings = F.coalesce(f"{hazard}_readings", F.lit(0))
        features.append((num_readings == 0).cast("double").alias(f"{hazard}_unseen"))
        for name in (f"{hazard}_hours", f"{hazard}_dose"):
            features.append(
                F.when(
                    num_readings > 0,
                    F.log1p(storage_hours * F.col(name) / num_readings),
                )
                .otherwise(0.0)
                .alias(name)
            )
    return repartition_and_join(
        lots, exposure, ["lot_id"], 2 * lots.count(), "left"
    ).select(*lots.columns, *features)


def lot_damage_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a heat and humidity damage model on inspected lots, and score newer lots."""
    return score_lots(
        LOTS.read(spark, data_dir), READINGS.read(spark, data_dir), cutoff, rules
    )

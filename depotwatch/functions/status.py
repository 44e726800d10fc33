"""Threshold checks and status classification of temperature/humidity pairs. A value equal to its threshold is safe."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotwatch.config import Rules, Sensor


def is_from_sensor(sensor: Sensor) -> Column:
    return F.col("metric") == sensor.metric


def sensor_reading(sensor: Sensor) -> Column:
    """Return the row's reading if it comes from ``sensor``, otherwise null."""
    return F.when(is_from_sensor(sensor), F.col("reading"))


def metric_threshold(rules: Rules) -> Column:
    """Return the threshold for the row's metric."""
    return F.coalesce(
        *(F.when(is_from_sensor(sensor), sensor.threshold) for sensor in rules.sensors)
    )


def exceeds_threshold(sensor: Sensor, margin: int = 0) -> Column:
    return is_from_sensor(sensor) & (F.col("reading") > sensor.threshold - margin)


def is_high(rules: Rules, margin: int = 0) -> Column:
    """Return whether the reading exceeds its threshold minus ``margin``. Supports Parquet predicate pushdown."""
    return exceeds_threshold(rules.temperature, margin) | exceeds_threshold(
        rules.humidity, margin
    )


def alarm_signal(rules: Rules, margin: int) -> Column:
    """Return true if the reading raises an alarm, false if it clears it, and null within the hysteresis ``margin``."""
    return F.when(is_high(rules), True).when(~is_high(rules, margin), False)


def classify_state(rules: Rules) -> Column:
    """Classify the row's ``temperature`` and ``humidity`` as critical, hot, humid, safe or unknown."""
    return _label_by_state(rules, lambda state: state)


def status_text(rules: Rules) -> Column:
    """Return the report text for the row's state."""
    return _label_by_state(rules, lambda state: getattr(rules.wording, state))


def header_text(rules: Rules) -> Column:
    return F.when(is_critical(rules), rules.wording.critical_header).otherwise(
        rules.wording.info_header
    )


def is_critical(rules: Rules) -> Column:
    is_hot, is_humid = _threshold_flags(rules)
    return is_hot & is_humid


def _threshold_flags(rules: Rules) -> tuple[Column, Column]:
    return (
        F.col("temperature") > rules.temperature.threshold,
        F.col("humidity") > rules.humidity.threshold,
    )


def _label_by_state(rules: Rules, get_label: Callable[[str], str]) -> Column:
    is_hot, is_humid = _threshold_flags(rules)
    return (
        F.when(is_hot.isNull() | is_humid.isNull(), get_label("unknown"))
        .when(is_hot & is_humid, get_label("critical"))
        .when(is_hot, get_label("hot"))
        .when(is_humid, get_label("humid"))
        .otherwise(get_label("safe"))
    )

"""Warehouse climate monitoring on Apache Spark: live alerts, status reports and historical analytics."""

from depotwatch.config import (
    DEFAULT_RULES,
    HUMIDITY,
    TEMPERATURE,
    BusySensor,
    Rules,
    Sensor,
    Wording,
)

__all__ = [
    "DEFAULT_RULES",
    "HUMIDITY",
    "TEMPERATURE",
    "BusySensor",
    "Rules",
    "Sensor",
    "Wording",
]

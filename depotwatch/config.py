"""Sensor, threshold and report configuration. Every job receives it as ``rules``."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import timedelta
from typing import Any, TypeVar

_Settings = TypeVar("_Settings")


@dataclass(frozen=True)
class Sensor:
    """Configuration for one sensor type: its topic, alert threshold and alert text."""

    metric: str
    topic: str
    value_field: str
    threshold: int
    alert_title: str
    label: str
    unit: str
    alert_interval: timedelta
    # Names of the warehouse id and timestamp fields in the producers' JSON payloads.
    id_field: str = "gudang_id"
    time_field: str = "timestamp"

    @property
    def fields(self) -> tuple[str, str, str]:
        return self.id_field, self.value_field, self.time_field


# Topics, field names and thresholds of the deployed sensors, with the Indonesian alert text shown to staff.
TEMPERATURE = Sensor(
    metric="temperature",
    topic="sensor-suhu-gudang",
    value_field="suhu",
    threshold=80,
    alert_title="[Peringatan Suhu Tinggi]",
    label="Suhu",
    unit="°C",
    alert_interval=timedelta(seconds=5),
)
HUMIDITY = Sensor(
    metric="humidity",
    topic="sensor-kelembaban-gudang",
    value_field="kelembaban",
    threshold=70,
    alert_title="[Peringatan Kelembaban Tinggi]",
    label="Kelembaban",
    unit="%",
    alert_interval=timedelta(seconds=10),
)


@dataclass(frozen=True)
class Wording:
    """Display strings for the status report.

    ``unknown`` is the status of a pair with a missing value. It defaults to the same text as ``safe``; override
    it to distinguish such pairs.
    """

    critical: str = "Bahaya tinggi! Barang berisiko rusak"
    hot: str = "Suhu tinggi, kelembaban normal"
    humid: str = "Kelembaban tinggi, suhu aman"
    safe: str = "Aman"
    unknown: str = "Aman"
    critical_header: str = "[PERINGATAN KRITIS]"
    info_header: str = "[INFO GABUNGAN]"
    warehouse: str = "Gudang"
    status: str = "Status"
    missing: str = "None"
    banner: str = "--- Batch Gabungan %d (Data Diproses: %s) ---"
    no_data: str = "Tidak ada data gabungan untuk diproses di batch ini."


@dataclass(frozen=True)
class BusySensor:
    """A skewed join key: a sensor with too many readings for one task. Its rows are salted across ``lanes`` tasks.

    Salting applies to all event times, or only to one ``time_bin`` of the interval join if set.
    """

    warehouse_id: str
    metric: str
    lanes: int
    time_bin: int | None = None

    def __post_init__(self) -> None:
        if self.lanes < 1:
            raise ValueError("lanes must be at least 1")


@dataclass(frozen=True)
class Rules:
    """Settings shared by the streaming monitor and the batch jobs.

    Attributes:
        tolerance: Maximum event-time difference, inclusive, for joining two readings from the same warehouse.
        lateness: Watermark delay: how far a reading may lag behind the latest one before stateful jobs drop it.
        report_interval: Trigger interval for streaming jobs other than the alerts.
        busy_sensors: Skewed sensors to salt in the join, in addition to those detected automatically. A stream-stream
            join inspects these and its backlog only on its first start, because they determine its checkpointed state.
        bulk_pairing: Whether streaming jobs use a batch join per micro-batch instead of a stream-stream join. Enabled
            by default if the job's first start is not in live mode. Restarts keep the same strategy.
        report_compression: Compression codec for report text files, such as ``gzip`` or ``none``. By default only a
            full history replay compresses them.
    """

    temperature: Sensor = TEMPERATURE
    humidity: Sensor = HUMIDITY
    tolerance: timedelta = timedelta(seconds=10)
    lateness: timedelta = timedelta(seconds=20)
    report_interval: timedelta = timedelta(seconds=5)
    wording: Wording = Wording()
    busy_sensors: tuple[BusySensor, ...] = ()
    bulk_pairing: bool | None = None
    report_compression: str | None = None

    def __post_init__(self) -> None:
        for name in ("tolerance", "lateness", "report_interval"):
            if getattr(self, name) < timedelta(0):
                raise ValueError(f"{name} must not be negative")
        for busy_sensor in self.busy_sensors:
            if busy_sensor.metric not in self.metrics:
                raise ValueError(f"unknown metric {busy_sensor.metric}")

    @property
    def sensors(self) -> tuple[Sensor, Sensor]:
        return self.temperature, self.humidity

    @property
    def metrics(self) -> list[str]:
        return [sensor.metric for sensor in self.sensors]


DEFAULT_RULES = Rules()


def load_rules(path: str) -> Rules:
    """Return the default rules with overrides from a TOML file whose keys and tables match the ``Rules`` fields."""
    with open(path, "rb") as file:
        return apply_overrides(DEFAULT_RULES, tomllib.load(file))


def apply_overrides(settings: _Settings, overrides: Mapping[str, Any]) -> _Settings:
    """Return a copy of ``settings`` with ``overrides`` applied recursively. Durations are given in seconds."""
    field_types = {field.name: field.type for field in fields(settings)}
    updates = {}
    for name, value in overrides.items():
        if name not in field_types:
            raise ValueError(f"unknown setting {name}")
        if is_dataclass(field_types[name]) and isinstance(value, Mapping):
            updates[name] = apply_overrides(getattr(settings, name), value)
        elif name == "busy_sensors":
            updates[name] = tuple(BusySensor(**sensor) for sensor in value)
        elif field_types[name] is timedelta and isinstance(value, int | float):
            updates[name] = timedelta(seconds=value)
        elif isinstance(value, field_types[name]):
            updates[name] = value
        else:
            raise ValueError(f"{name} cannot be {value!r}")
    return replace(settings, **updates)

"""Spark session setup. SQL settings from the deployment take precedence over the defaults defined here."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Capturing each expression's Python call site takes longer than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same dozens of stages, so their generated code should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("depotwatch").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _missing_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def stream_partitions(spark: SparkSession) -> int:
    """Return the number of streaming state partitions. Defaults to one per core in local mode."""
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for the duration of the block, without overriding existing session settings."""
    with _SETTINGS_LOCK:
        applied = _missing_defaults(spark, defaults)
        try:
            for key, value in applied.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in applied:
                spark.conf.unset(key)


def _missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }

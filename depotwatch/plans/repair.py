"""Recover readings that the monitor misses because of malformed messages or mistyped warehouse ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules, Sensor
from depotwatch.functions.lenient import (
    normalize_warehouse_id,
    get_field_ignore_case,
    parse_fields_lenient,
    parse_reading_lenient,
    parse_timestamp_lenient,
)
from depotwatch.functions.status import is_high
from depotwatch.operators.codec import decode
from depotwatch.operators.readings import filter_complete_readings, union_all
from depotwatch.sources.tables import READINGS, WAREHOUSES
from depotwatch.sources.topics import read_recorded_messages

_FIELDS = ("warehouse_id", "reading", "event_time")


def repair_messages(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Return the sensor's readings that are incomplete after strict decoding but complete after lenient parsing.

    ``repaired`` lists the recovered fields. ``missed_alert`` flags an above-threshold reading whose value the
    monitor could not parse.
    """
    raw_id, raw_value, raw_time = (
        get_field_ignore_case(F.col("fields"), name) for name in sensor.fields
    )
    fallbacks = dict(
        zip(
            _FIELDS,
            (
                raw_id,
                parse_reading_lenient(raw_value),
                parse_timestamp_lenient(raw_time),
            ),
            strict=True,
        )
    )
    missing_fields = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in _FIELDS)
    )
    reparsed = (
        decode(messages, sensor, keep=["msg_value"])
        .withColumns(
            {"repaired": missing_fields, "was_unread": F.col("reading").isNull()}
        )
        .filter(F.col("repaired") != "")
        # Explode a single-element array so that the downstream filters don't each re-parse the payload.
        .withColumn(
            "fields", F.explode(F.array(parse_fields_lenient(F.col("msg_value"))))
        )
        .withColumns(
            {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
    )
    missed_alert = (F.col("was_unread") & (F.col("reading") > sensor.threshold)).alias(
        "missed_alert"
    )
    return filter_complete_readings(reparsed).select(
        "metric", "msg_partition", "msg_offset", *_FIELDS, "repaired", missed_alert
    )


def message_salvage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recover readings from messages with quoted numbers, millisecond timestamps and similar format errors."""
    messages = read_recorded_messages(spark, data_dir, rules)
    return union_all(
        repair_messages(messages[sensor.metric], sensor) for sensor in rules.sensors
    )


def match_mistyped_ids(
    readings: DataFrame, warehouses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings and alerts per unregistered ``sent_id`` that matches exactly one registered id once normalized."""
    registered = (
        warehouses.groupBy(_canonical_id_column("warehouse_id"))
        .agg(
            F.min("warehouse_id").alias("warehouse_id"),
            F.count("*").alias("candidates"),
        )
        .filter((F.col("candidates") == 1) & (F.col("spelling") != ""))
    )
    sent_id_counts = readings.groupBy(F.col("warehouse_id").alias("sent_id")).agg(
        F.count("*").alias("readings"), F.count_if(is_high(rules)).alias("alerts")
    )
    return (
        sent_id_counts.select("*", _canonical_id_column("sent_id"))
        .join(registered, "spelling")
        .filter(F.col("sent_id") != F.col("warehouse_id"))
        .select("sent_id", "warehouse_id", "readings", "alerts")
    )


def _canonical_id_column(column: str) -> Column:
    return normalize_warehouse_id(F.col(column)).alias("spelling")


def mistyped_id_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map mistyped ids to registered warehouses, so that their alerts reach the right staff."""
    return match_mistyped_ids(
        READINGS.read(spark, data_dir), WAREHOUSES.read(spark, data_dir), rules
    )

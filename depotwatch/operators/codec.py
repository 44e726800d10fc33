"""Convert between messages and readings, for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules, Sensor
from depotwatch.functions.payload import build_body, parse_body, timestamp_from_seconds
from depotwatch.functions.status import is_from_sensor
from depotwatch.operators.readings import union_all


def parse_messages(messages: DataFrame, sensor: Sensor) -> DataFrame:
    """Parse each message body and add ``warehouse_id``, ``reading`` and ``unix_seconds`` columns.

    The fields come from a single-row generator, because Spark would otherwise inline the JSON parsing into every
    filter on them and parse each body several times.
    """
    fields = F.inline(F.array(parse_body(F.col("msg_value"), sensor)))
    return messages.select("*", fields.alias("warehouse_id", "reading", "unix_seconds"))


def decode(messages: DataFrame, sensor: Sensor, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a reading, with nulls for unparseable fields. ``keep`` lists extra columns to retain."""
    return parse_messages(messages, sensor).select(
        F.lit(sensor.metric).alias("metric"),
        "msg_partition",
        "msg_offset",
        "warehouse_id",
        "reading",
        timestamp_from_seconds(F.col("unix_seconds")).alias("event_time"),
        F.col("msg_timestamp").alias("ingest_time"),
        *keep,
    )


def decode_all(
    messages_by_metric: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode the messages of both sensors and union the readings."""
    return union_all(
        decode(messages_by_metric[sensor.metric], sensor, keep)
        for sensor in rules.sensors
    )


def encode(readings: DataFrame, sensor: Sensor) -> DataFrame:
    """Encode the sensor's readings as messages. Null keys spread a high-volume warehouse across all partitions."""
    body = build_body(
        F.col("warehouse_id"), F.col("reading"), F.col("event_time"), sensor
    )
    return readings.filter(is_from_sensor(sensor)).select(
        F.lit(None).cast("binary").alias("msg_key"), body.alias("msg_value")
    )

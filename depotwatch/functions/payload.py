"""Parse and serialize sensor JSON payloads: a warehouse id, an integer reading and a timestamp in epoch seconds."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from depotwatch.config import Sensor
from depotwatch.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    SECOND,
    MIN_TIMESTAMP_MICROS,
)

_JSON_OBJECT_SCHEMA = "map<string,string>"
# Captures a quoted string as (opening quote)(rest). Possessive quantifiers avoid a stack overflow on long strings.
_QUOTED_STRING_PATTERN = r"""(?s)(["'])((?:[^"'\\]++|\\.|(?!\1)["'])*+\1)"""
_STRING_TAG = "s"


def parse_body(body: Column, sensor: Sensor) -> Column:
    """Parse the sensor's three fields into a struct. An invalid field is null; malformed JSON makes all three null."""
    types = (StringType(), IntegerType(), DoubleType())
    schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(sensor.fields, types, strict=True)
        ]
    )
    return F.from_json(body.cast("string"), schema)


def build_body(
    warehouse_id: Column, reading: Column, event_time: Column, sensor: Sensor
) -> Column:
    """Serialize the values as a UTF-8 JSON body, omitting null fields."""
    values = (warehouse_id, reading, timestamp_to_seconds(event_time))
    fields = [
        value.alias(name) for name, value in zip(sensor.fields, values, strict=True)
    ]
    return F.to_json(F.struct(*fields)).cast("binary")


def is_json_object(body: Column) -> Column:
    return F.from_json(body.cast("string"), _JSON_OBJECT_SCHEMA).isNotNull()


def timestamp_from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds, or null if NaN or outside years 1 to 9999."""
    in_range = (seconds >= MIN_TIMESTAMP_MICROS // SECOND) & (
        seconds < MAX_TIMESTAMP_MICROS // SECOND
    )
    return F.when(in_range, F.timestamp_micros((seconds * SECOND).cast("long")))


def timestamp_to_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to epoch seconds that round-trip for all times within 270 years of 1970.

    In some years the nearest double falls just short of the exact microsecond and would be truncated on decoding.
    The next representable double is returned in that case.
    """
    micros = F.unix_micros(timestamp)
    seconds = micros / SECOND
    # Between 0.5 and 1.5 units in the last place (ULP), so the sum rounds to the next double.
    ulp_step = seconds * (0.6 * sys.float_info.epsilon)
    return F.when(
        F.abs((seconds * SECOND).cast("long")) < F.abs(micros), seconds + ulp_step
    ).otherwise(seconds)


def parse_tagged_fields(body: Column) -> Column:
    """Parse top-level fields into a map for ``field_name`` and ``json_value_type``, or null if not a JSON object.

    ``76`` and ``"76"`` are indistinguishable when parsed as strings, so every quoted string is tagged before parsing.
    """
    return F.from_json(
        F.regexp_replace(
            body.cast("string"), _QUOTED_STRING_PATTERN, f"$1{_STRING_TAG}$2"
        ),
        _JSON_OBJECT_SCHEMA,
    )


def field_name(tagged_key: Column) -> Column:
    return F.substr(tagged_key, F.lit(len(_STRING_TAG) + 1))


def json_value_type(tagged_value: Column) -> Column:
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"^-?\d++$"), "integer")
        .otherwise("float")
    )

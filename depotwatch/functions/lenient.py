"""Best-effort parsers for malformed payloads. Only the repair jobs use them; the monitor parses strictly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotwatch.functions.payload import timestamp_from_seconds

_JSON_OBJECT_SCHEMA = "map<string,string>"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Require an explicit UTC offset because the producer's time zone is unknown.
_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
# The printable ASCII characters and their full-width forms, which East Asian keyboards produce.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def parse_fields_lenient(body: Column) -> Column:
    """Parse a JSON object into top-level (key, value) strings, unwrapping a single-element array if needed."""
    text = body.cast("string")
    json_array = F.from_json(text, f"array<{_JSON_OBJECT_SCHEMA}>")
    return F.map_entries(
        F.coalesce(
            F.from_json(text, _JSON_OBJECT_SCHEMA),
            F.when(F.size(json_array) == 1, json_array[0]),
        )
    )


def get_field_ignore_case(fields: Column, name: str) -> Column:
    """Return the value of the first entry in ``fields`` whose key matches ``name`` case-insensitively."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["key"]) == name.lower()), 0
    )["value"]


def parse_reading_lenient(text: Column) -> Column:
    """Parse a quoted or unquoted number and round it to the nearest integer. Return null on 32-bit overflow."""
    return F.round(_parse_number(text)).try_cast("int")


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse epoch seconds, epoch milliseconds if out of range for seconds, or an ISO 8601 timestamp."""
    number = _parse_number(text)
    from_millis = F.when(
        timestamp_from_seconds(number / 1000).isNotNull(),
        F.timestamp_millis(number.cast("long")),
    )
    return F.coalesce(
        timestamp_from_seconds(number),
        from_millis,
        F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
    )


def normalize_warehouse_id(warehouse_id: Column) -> Column:
    """Convert full-width characters to ASCII, drop any building section after a slash, then trim and uppercase."""
    return F.upper(
        F.trim(
            F.substring_index(F.translate(warehouse_id, _FULL_WIDTH, _ASCII), "/", 1)
        )
    )


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))

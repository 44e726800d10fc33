"""Helpers for building small test inputs and comparing results with the SQL definitions."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from depotwatch.config import DEFAULT_RULES, HUMIDITY, TEMPERATURE
from depotwatch.definitions import sql_definition
from depotwatch.sources.topics import FolderTopic, recorded_topics
from depotwatch.streaming.run import StreamRun

START = datetime(2025, 3, 3, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_MESSAGE_FIELDS = {
    "msg_offset": _ID,
    "msg_partition": _ID,
    "msg_timestamp": _TIME,
    "msg_value": pa.binary(),
}
SCHEMAS = {
    "temperature_topic": _MESSAGE_FIELDS,
    "humidity_topic": _MESSAGE_FIELDS,
    "sensor_readings": dict(
        reading_id=_ID,
        warehouse_id=_TEXT,
        metric=_TEXT,
        reading=_INT,
        event_time=_TIME,
        ingest_time=_TIME,
    ),
    "warehouses": dict(warehouse_id=_TEXT, site_id=_TEXT, region_name=_TEXT),
    "limit_changes": dict(
        change_id=_ID,
        warehouse_id=_TEXT,
        metric=_TEXT,
        max_allowed=_INT,
        valid_from=_TIME,
        entered_at=_TIME,
    ),
    "stored_lots": dict(
        lot_id=_ID,
        warehouse_id=_TEXT,
        goods_type=_TEXT,
        stored_from=_TIME,
        stored_until=_TIME,
        damaged=_INT,
    ),
}


def at(seconds=0.0, **span):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **span)


def seconds_since_start(timestamp):
    return None if timestamp is None else (timestamp - START).total_seconds()


def arrow_table(table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(data_dir, table_name, rows):
    pq.write_table(arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet")


def write_tables(data_dir, **tables):
    """Write every table in ``SCHEMAS``, empty unless rows are provided, and return ``data_dir`` as a string."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def history(rows):
    """Rows of ``sensor_readings`` from (warehouse_id, metric, reading, event_time); each arrives at once."""
    return [(reading_id, *row, row[-1] or START) for reading_id, row in enumerate(rows)]


def make_df(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_readings_df(spark, rows):
    return make_df(spark, "sensor_readings", history(rows))


def body(sensor, warehouse_id, value, event_time):
    return json.dumps(
        dict(
            zip(
                sensor.fields,
                (warehouse_id, value, event_time and event_time.timestamp()),
                strict=True,
            )
        )
    ).encode()


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    utc_columns = [
        column.cast(_TIME) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in utc_columns), strict=True))


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def read_text_output(output_dir):
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).glob("part-*"))
    )


def count_rows_written(action, output_dir):
    """Run ``action`` and count the rows in the Parquet files it creates under ``output_dir``."""
    existing_files = set(Path(output_dir).rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(output_dir).rglob("*.parquet")) - existing_files
    )


def query_duckdb(data_dir, sql, **dataframes):
    """Run DuckDB SQL over the tables in ``data_dir`` and the given Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(f"{data_dir}/{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        for table_name, df in dataframes.items():
            connection.register(table_name, df.toArrow())
        return pa.table(connection.sql(sql).arrow())


def assert_matches_definition(job, result_df, data_dir):
    """Assert that the schema and rows match the job's SQL definition, ignoring row order. Return the row count."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql_definition(job))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(_ID)
            expected_col = expected_col.cast(_ID)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
    return len(actual)


class Feed:
    """Test producer for two file-backed topics. ``data_dir`` holds every message sent so far."""

    def __init__(self, spark, base_dir, rules=DEFAULT_RULES, **read_options):
        self.spark = spark
        self.data_dir = f"{base_dir}/topics"
        self.out_dir = f"{base_dir}/out"
        recordings = recorded_topics(self.data_dir).items()
        self.topics = {
            metric: FolderTopic(topic.path, read_options)
            for metric, topic in recordings
        }
        self.rules, self._sent = rules, 0
        for topic in self.topics.values():
            Path(topic.path).mkdir(parents=True)

    def send(self, temperatures=(), humidities=()):
        """Send readings given as (warehouse_id, value, event seconds[, arrival seconds])."""
        for sensor, readings in ((TEMPERATURE, temperatures), (HUMIDITY, humidities)):
            messages = [
                (
                    self._sent + i,
                    0,
                    at(reading[-1]),
                    body(sensor, *reading[:2], at(reading[2])),
                )
                for i, reading in enumerate(readings)
            ]
            self.deliver(sensor, messages)

    def deliver(self, sensor, messages):
        staging_file = Path(self.topics[sensor.metric].path) / f".{uuid.uuid4().hex}"
        pq.write_table(arrow_table("temperature_topic", messages), staging_file)
        staging_file.rename(staging_file.with_name(f"{staging_file.name[1:]}.parquet"))
        self._sent += len(messages)

    def subscribe(self, rules=None, **options):
        return StreamRun.subscribe(
            self.spark, self.topics, self.out_dir, rules or self.rules, **options
        )

    def run(self, watch_job, **options):
        """Resume ``watch_job`` from its checkpoint, process all available messages and stop it."""
        return self.subscribe(**options).execute(watch_job)

    def forget_last_commit(self, query_name):
        """Delete the latest checkpoint commit to simulate a crash after the write, so the last batch is replayed."""
        commits_dir = Path(self.out_dir, "progress", query_name, "commits")
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / entry).unlink(missing_ok=True)

"""Message topics. Kafka and Parquet directories yield the same rows, so jobs are independent of the backend."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depotwatch import files
from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import MILLISECOND, MINUTE, SECOND, timestamp_literal
from depotwatch.operators.codec import decode_all
from depotwatch.operators.readings import union_all
from depotwatch.sources.tables import stream_parquet

MESSAGE_SCHEMA = "msg_partition BIGINT, msg_offset BIGINT, msg_timestamp TIMESTAMP, msg_key BINARY, msg_value BINARY"

_RECENT_WINDOW = 10 * MINUTE
# Source options that make Spark split a backlog into multiple micro-batches.
_RATE_LIMIT_OPTIONS = {
    "maxoffsetspertrigger",
    "maxfilespertrigger",
    "maxbytespertrigger",
}


class Topic(Protocol):
    """A message log. Reads return ``MESSAGE_SCHEMA``; writes require ``msg_key`` and ``msg_value``."""

    read_options: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages."""

    def read_recent(self, spark: SparkSession) -> DataFrame:
        """Read the last few minutes of available messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def stream_from_end(self, spark: SparkSession, bookmark_path: str) -> DataFrame:
        """Stream messages that arrive after the initial start. That position may be saved to ``bookmark_path``."""

    def write(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages."""


def is_paced(topic: Topic) -> bool:
    """Return whether streaming reads are rate limited, splitting the backlog into multiple micro-batches."""
    return any(option.lower() in _RATE_LIMIT_OPTIONS for option in topic.read_options)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``read_options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` to rate limit a catch-up or
    ``minPartitions`` to parallelize decoding of a topic with few partitions. ``client_options`` (``kafka.*``, e.g.
    credentials) apply to both reads and writes.
    """

    servers: str
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        """Build the source options. Offsets the broker no longer retains are skipped so that monitoring continues."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        return {**self._connection(), **subscription, **self.read_options}

    def recent_options(self, unix_seconds: float) -> dict[str, str]:
        """Build the source options for reading recent messages.

        ``startingTimestamp`` takes precedence over ``startingOffsets``. Partitions with no newer messages yield no rows.
        """
        start_millis = str(int(unix_seconds * SECOND - _RECENT_WINDOW) // MILLISECOND)
        timestamp_options = {
            "startingTimestamp": start_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return {**self.source_options("earliest"), **timestamp_options}

    def sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options("earliest")).load()
        )

    def read_recent(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka")
            .options(**self.recent_options(time.time()))
            .load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.source_options("earliest"))
            .load()
        )

    def stream_from_end(self, spark: SparkSession, bookmark_path: str) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.source_options("latest"))
            .load()
        )

    def write(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(**self.sink_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.client_options}


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        *(
            F.col(name).alias(f"msg_{name}")
            for name in ("offset", "timestamp", "key", "value")
        ),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used to replay recorded messages or to pass messages between jobs.

    There is no broker to assign partitions and offsets. Unless supplied, the partition is null and the offset is the
    row index within the file. ``read_options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``.
    """

    path: str
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_offsets(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def read_recent(self, spark: SparkSession) -> DataFrame:
        messages = self.read(spark)
        (latest_micros,) = messages.agg(F.unix_micros(F.max("msg_timestamp"))).first()
        return messages.filter(
            F.col("msg_timestamp")
            > timestamp_literal((latest_micros or 0) - _RECENT_WINDOW)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages. Files that expire before being read are skipped, like expired Kafka offsets."""
        options = {"ignoreMissingFiles": "true", **self.read_options}
        return _with_offsets(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, **options)
        )

    def stream_from_end(self, spark: SparkSession, bookmark_path: str) -> DataFrame:
        """Stream new messages, using file metadata to skip backlog files without opening them.

        The bookmark stores the latest modification time at the initial start. It also stores the names of the files
        with that timestamp, because a file that arrives just afterwards can have the same one.
        """
        if not files.exists(spark, bookmark_path):
            files.write_text(
                spark, bookmark_path, json.dumps(self._newest_files(spark))
            )
        bookmark = json.loads(files.read_text(spark, bookmark_path))
        if not bookmark:
            return self.stream(spark)
        mtime = F.col("_metadata.file_modification_time")
        cutoff = F.timestamp_millis(F.lit(bookmark["modified"]))
        is_new = (mtime > cutoff) | (
            (mtime == cutoff) & ~F.col("_metadata.file_name").isin(bookmark["names"])
        )
        return self.stream(spark).filter(is_new)

    def write(self, messages: DataFrame) -> None:
        _with_broker_metadata(messages).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            _with_broker_metadata(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _newest_files(self, spark: SparkSession) -> dict:
        files_df = spark.read.format("binaryFile").load(self.path)
        latest_row = (
            files_df.groupBy(F.unix_millis("modificationTime").alias("modified"))
            .agg(F.collect_list("_metadata.file_name").alias("names"))
            .orderBy(F.desc("modified"))
            .first()
        )
        return latest_row.asDict() if latest_row else {}


def _with_offsets(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "msg_offset", F.coalesce("msg_offset", "_metadata.row_index")
    )


def _with_broker_metadata(messages: DataFrame) -> DataFrame:
    """Add defaults for any missing metadata columns that a broker would normally assign."""
    defaults: dict[str, Column] = {
        "msg_partition": F.lit(None).cast("long"),
        "msg_offset": F.lit(None).cast("long"),
        "msg_timestamp": F.current_timestamp(),
    }
    metadata_cols = [
        name if name in messages.columns else value.alias(name)
        for name, value in defaults.items()
    ]
    return messages.select(*metadata_cols, "msg_key", "msg_value")


def kafka_topics(
    servers: str, rules: Rules = DEFAULT_RULES, **options: str
) -> dict[str, Topic]:
    """Map each metric to its Kafka topic."""
    client_options = {
        key: value for key, value in options.items() if key.startswith("kafka.")
    }
    read_options = {
        key: value for key, value in options.items() if key not in client_options
    }
    return {
        sensor.metric: KafkaTopic(servers, sensor.topic, read_options, client_options)
        for sensor in rules.sensors
    }


def folder_topics(
    root: str, rules: Rules = DEFAULT_RULES, **options: str
) -> dict[str, Topic]:
    """Map each metric to a ``FolderTopic`` under ``root``, named after its Kafka topic."""
    return {
        sensor.metric: FolderTopic(f"{root}/{sensor.topic}", options)
        for sensor in rules.sensors
    }


def recorded_topics(data_dir: str, rules: Rules = DEFAULT_RULES) -> dict[str, Topic]:
    """Map each metric to its recorded topic, ``<metric>_topic.parquet``, stored alongside the source tables."""
    return {
        metric: FolderTopic(f"{data_dir}/{metric}_topic.parquet")
        for metric in rules.metrics
    }


def read_recorded_messages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    return {
        metric: topic.read(spark)
        for metric, topic in recorded_topics(data_dir, rules).items()
    }


def read_recorded_readings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return decode_all(read_recorded_messages(spark, data_dir, rules), rules)


def union_with_metric(messages_by_metric: Mapping[str, DataFrame]) -> DataFrame:
    """Union the messages from all topics, adding a ``metric`` column to identify the source."""
    return union_all(
        df.withColumn("metric", F.lit(metric))
        for metric, df in messages_by_metric.items()
    )

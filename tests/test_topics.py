import os
from pathlib import Path

from depotwatch.config import TEMPERATURE
from depotwatch.operators.codec import decode, encode
from depotwatch.sources.topics import from_kafka, is_paced, kafka_topics, to_kafka
from tests.support import at, body, make_readings_df, collect_rows


def test_kafka_options():
    # The broker address is a placeholder; no connection is made.
    topic = kafka_topics(
        "broker:9092", minPartitions="64", **{"kafka.security.protocol": "SSL"}
    )["humidity"]
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.sink_options() == {
        **connection_options,
        "topic": "sensor-kelembaban-gudang",
    }
    assert topic.source_options("latest") == {
        **connection_options,
        "subscribe": "sensor-kelembaban-gudang",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.recent_options(1_700_000_600.5)["startingTimestamp"] == "1700000000500"
    assert not is_paced(topic) and is_paced(
        kafka_topics("broker:9092", maxOffsetsPerTrigger="9")["humidity"]
    )


def test_kafka_records_decode_and_encode(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    kafka_df = spark.createDataFrame(
        [(None, body(TEMPERATURE, "G1", 84, at(1)), "any", 2, 7, at(3))], schema
    )
    assert collect_rows(decode(from_kafka(kafka_df), TEMPERATURE)) == [
        ("temperature", 2, 7, "G1", 84, at(1), at(3))
    ]
    encoded_df = to_kafka(
        encode(make_readings_df(spark, [("G1", "temperature", 84, None)]), TEMPERATURE)
    )
    assert encoded_df.dtypes == [("key", "binary"), ("value", "binary")]
    assert collect_rows(encoded_df) == [(None, b'{"gudang_id":"G1","suhu":84}')]

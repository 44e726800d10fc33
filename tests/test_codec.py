import json
import random
from datetime import UTC, datetime, timedelta

from depotwatch.config import HUMIDITY
from depotwatch.operators.codec import decode, encode
from depotwatch.sources.topics import FolderTopic
from tests.awkward import EPOCH
from tests.support import START, collect_multiset, make_df, make_readings_df

TIME = EPOCH + timedelta(seconds=100)
UNREADABLE_ROW = (None, None, None, "unreadable")
# Synthetic payloads, most of them deliberately invalid, mapped to the expected (warehouse ID, reading, event time, verdict).
BODIES = {
    b'{"gudang_id":"G1","suhu":81,"timestamp":100}': ("G1", 81, TIME, "accepted"),
    b'{"timestamp":100.0000009,\n\t"x":{"suhu":1},"suhu":-5,"gudang_id":" g\\u00e9"}': (
        " gé",
        -5,
        TIME,
        "accepted",
    ),
    b'{"gudang_id":7,"suhu":81,"timestamp":100}': ("7", 81, TIME, "accepted"),
    b'{"gudang_id":"","suhu":81,"timestamp":100}': ("", 81, TIME, "no_warehouse"),
    b'{"suhu":81,"timestamp":100}': (None, 81, TIME, "no_warehouse"),
    b"{}": (None, None, None, "no_warehouse"),
    b'{"suhu":"x","timestamp":NaN}': (None, None, None, "no_warehouse"),
    b'{"gudang_id":"G1","suhu":81.0,"timestamp":100}': ("G1", None, TIME, "no_reading"),
    b'{"gudang_id":"G1","suhu":"81","timestamp":100}': ("G1", None, TIME, "no_reading"),
    b'{"gudang_id":"G1","suhu":[81],"timestamp":100}': ("G1", None, TIME, "no_reading"),
    b'{"gudang_id":"G1","suhu":{"timestamp":1},"timestamp":100}': (
        "G1",
        None,
        TIME,
        "no_reading",
    ),
    b'{"gudang_id":"G1","suhu":2147483648,"timestamp":100}': (
        "G1",
        None,
        TIME,
        "no_reading",
    ),
    b'{"gudang_id":"G1","SUHU":81,"kelembaban":81,"timestamp":100}': (
        "G1",
        None,
        TIME,
        "no_reading",
    ),
    b'{"gudang_id":"G1","suhu":81,"timestamp":"100"}': ("G1", 81, None, "no_time"),
    b'{"gudang_id":"G1","suhu":81,"timestamp":NaN}': ("G1", 81, None, "no_time"),
    b'{"gudang_id":"G1","suhu":81,"timestamp":1e300}': ("G1", 81, None, "no_time"),
    b'{"gudang_id":"G1","suhu":81,"timestamp":253402300800}': (
        "G1",
        81,
        None,
        "no_time",
    ),
    b'{"gudang_id":"G1","suhu":81,"timestamp":-62135596801}': (
        "G1",
        81,
        None,
        "no_time",
    ),
    b'[{"gudang_id":"G1","suhu":81,"timestamp":100}]': UNREADABLE_ROW,
    b"not json": UNREADABLE_ROW,
    b"\xfe\x80\x00": UNREADABLE_ROW,
    b"": UNREADABLE_ROW,
    None: UNREADABLE_ROW,
}


def messages(spark, payloads):
    return make_df(
        spark,
        "temperature_topic",
        [(offset, 0, START, payload) for offset, payload in enumerate(payloads)],
    )


def test_encode_decode_round_trip_preserves_microsecond_precision(spark, tmp_path):
    rng = random.Random(1)
    timestamps = [
        datetime(year, 6, 1, tzinfo=UTC) + timedelta(microseconds=rng.randrange(10**12))
        for year in range(1850, 2100)
        for _ in range(20)
    ]
    warehouse_ids = [None, "", " G1 ", 'é "x" \\ \n', "ＷＨ-\U0001f3ed"]
    values = [None, 0, -(2**31), 2**31 - 1]
    readings_df = make_readings_df(
        spark,
        [
            (rng.choice(warehouse_ids), "humidity", rng.choice(values), t)
            for t in [None, *timestamps]
        ],
    )
    topic = FolderTopic(str(tmp_path))
    topic.write(encode(readings_df, HUMIDITY))
    columns = "warehouse_id", "reading", "event_time"
    assert collect_multiset(
        decode(topic.read(spark), HUMIDITY), *columns
    ) == collect_multiset(readings_df, *columns)

"""Small synthetic tables that hit boundary conditions far more often than real data would.

Timestamps fall on coarse grids or one microsecond off them, to hit tolerance, gap, midnight and watermark
boundaries exactly. The data includes extreme IDs, values and timestamps, and duplicate, resent and incomplete rows.
"""

import random
from datetime import UTC, datetime, timedelta

from depotwatch.config import DEFAULT_RULES
from tests.support import body, write_tables

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HISTORY_START = datetime(2025, 2, 14, tzinfo=UTC)
_EXTREME_TIMES = [datetime(1, 1, 2, tzinfo=UTC), datetime(9999, 12, 29, tzinfo=UTC)]
# The last two IDs sort differently in UTF-8 and UTF-16.
_IDS = ["A", "B", "a", "A ", "", 'é "x"', "Ａ", "\U0001f3ed"]
_REGISTRY = [
    *((name, "north", "Nörd") for name in ("A", "B", "", "Ａ", "\U0001f3ed")),
    ("a", None, "Nörd"),
    ("quiet", "north", None),
    *((f"C{i}", "chain", None) for i in range(9)),
    *((f"T{i}", "chain", "unknown") for i in range(3)),
]
# Deliberately malformed and unusual payloads. VALUE is a placeholder for the topic's value field.
_EDGE_CASE_BODIES = [
    b"",
    b"   ",
    b"\xfe\x80 noise",
    b"null",
    b"17",
    b"{}",
    b'{"other": {"gudang_id": "A"}, "list": [1], "": true, "big": 123456789012345678901234567890, "e": 1e2}',
    b'[{"gudang_id": "A", "VALUE": 99, "timestamp": 1742169600}]',
    b'{"gudang_id": "A", "VALUE": 99,',
    b'{"gudang_id": "A", "VALUE": 99.0, "timestamp": 1742169600}',
    b'{"gudang_id": "A", "VALUE": "99", "timestamp": 1742169600, "note": "it\'s \\"{\\\\"}',
    b'{"gudang_id": "A", "VALUE": 3000000000, "timestamp": 1742169600}',
    b'{"gudang_id": "A", "VALUE": 99, "timestamp": NaN}',
    b'{"gudang_id": "A", "VALUE": 99, "timestamp": 1742169600000}',
    b'{"gudang_id": "A", "VALUE": 99, "timestamp": "1742169600"}',
    b'{"gudang_id": "A", "VALUE": "70.5", "timestamp": "2025-03-17T07:00:00.25+07:00"}',
    b'{"gudang_id": "A", "VALUE": 99, "timestamp": "2025-03-17T07:00:00"}',
    b'{"Gudang_ID": "A", "VALUE": -2.5, "TIMESTAMP": 1742169600.5}',
    b'{"gudang\\u005fid": 7, "VALUE": 99, "timestamp": 1742169600}',
]


def write_edge_case_tables(directory, seed=0):
    rng = random.Random(seed)
    topics = {
        f"{sensor.metric}_topic": _random_messages(rng, sensor)
        for sensor in DEFAULT_RULES.sensors
    }
    return write_tables(
        directory,
        sensor_readings=_readings(rng),
        warehouses=_REGISTRY,
        limit_changes=_random_limit_changes(rng),
        stored_lots=_random_lots(rng),
        **topics,
    )


def _random_grid_time(rng, origin, step, step_range):
    return origin + timedelta(
        seconds=step * rng.randint(*step_range),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _random_value(rng, sensor):
    if rng.random() < 0.03:
        return rng.choice([-(2**31), 2**31 - 1, -127, 32767, 0, 120, 121])
    return sensor.threshold + rng.randint(-5, 6)


def _random_messages(rng, sensor):
    events = []
    for day in (10, 17, 24):
        for _ in range(220):
            event_time = _random_grid_time(
                rng, datetime(2025, 3, day, tzinfo=UTC), 5, (-50, 50)
            )
            delay = timedelta(
                seconds=rng.choice([0, 0, 0, 0, 5, 20, 25, 30, 65, 305, 7 * 86400])
            )
            events.append(
                (rng.choice(["A"] * 6 + _IDS), event_time, event_time + delay)
            )
    for origin in (EPOCH, *_EXTREME_TIMES):
        ingest_time = (
            datetime(2025, 4, 9, tzinfo=UTC)
            if origin.year == 9999
            else datetime(2025, 3, 9, tzinfo=UTC)
        )
        events += [
            ("B", origin + timedelta(seconds=10 * rng.randint(-20, 8)), ingest_time)
            for _ in range(25)
        ]
    messages = [
        (
            ingest_time,
            body(
                sensor,
                *(
                    _maybe_null(rng, field)
                    for field in (warehouse_id, _random_value(rng, sensor), event_time)
                ),
            ),
        )
        for warehouse_id, event_time, ingest_time in events
    ]
    edge_cases = [
        None,
        *(
            payload.replace(b"VALUE", sensor.value_field.encode())
            for payload in _EDGE_CASE_BODIES
        ),
    ]
    messages += [
        (datetime(2025, 3, 17, tzinfo=UTC), payload) for payload in edge_cases
    ] + rng.sample(messages, 40)
    if sensor is DEFAULT_RULES.temperature:
        # Periods when only this topic has messages: one minute below the stall threshold, exactly at it, and ongoing.
        for month, day, minutes in ((3, 12, 4), (3, 19, 5), (4, 10, 6)):
            messages += [
                (datetime(2025, month, day, 0, minute, tzinfo=UTC), None)
                for minute in range(minutes)
            ]
    rng.shuffle(messages)
    offsets = sorted(rng.sample(range(len(messages) + 60), len(messages)))
    return [
        (2**33 + offset // 2, offset % 2, *message)
        for offset, message in zip(offsets, messages, strict=True)
    ]


def _readings(rng):
    readings = []
    for sensor in DEFAULT_RULES.sensors:
        events = [
            (rng.choice(_IDS), _random_grid_time(rng, _HISTORY_START, 1800, (0, 240)))
            for _ in range(900)
        ]
        events += [
            (
                "A",
                _random_grid_time(
                    rng, _HISTORY_START + timedelta(days=3), 1, (-90, 90)
                ),
            )
            for _ in range(200)
        ]
        events += [("B", _random_grid_time(rng, EPOCH, 5, (-6, 6))) for _ in range(15)]
        events += [
            ("B", _random_grid_time(rng, EPOCH, 7200, (-90, 20))) for _ in range(40)
        ]
        events += [("a", event_time) for event_time in _EXTREME_TIMES]
        readings += [
            (
                _maybe_null(rng, warehouse_id),
                sensor.metric,
                _maybe_null(rng, _random_value(rng, sensor)),
                _maybe_null(rng, event_time),
            )
            for warehouse_id, event_time in events
        ]

    def make_hourly(warehouse_id, metric, hours, value):
        return [
            (warehouse_id, metric, value, _HISTORY_START + timedelta(hours=hour))
            for hour in hours
        ]

    # Sensors at and just below the stuck threshold, plus warehouses that overheat sequentially or simultaneously.
    readings += make_hourly("stuck", "humidity", range(9), 60) + make_hourly(
        "stuck", "humidity", range(9, 17), 61
    )
    readings += make_hourly("stuck", "humidity", range(17, 40), 62) + make_hourly(
        "stuck", "temperature", range(40), 70
    )
    for position, i in enumerate(rng.sample(range(9), 9)):
        readings += make_hourly(
            f"C{i}",
            "temperature",
            range(6 * position, 6 * position + 9 + (position == 8)),
            90,
        )
    for i in range(3):
        readings += make_hourly(f"T{i}", "temperature", range(3), 90)

    resent = rng.sample(readings[:2000], 60)
    readings += [
        (warehouse_id, metric, rng.choice([None, 75, 85]), event_time)
        for warehouse_id, metric, _, event_time in resent
    ]
    # Misspelled IDs that match one, several or none of the registered IDs.
    for warehouse_id in ("c1", " C2 ", "Ｃ３/bay", "a/annexe", "/annexe", "C99"):
        readings += make_hourly(warehouse_id, "humidity", range(2), 71)
    rows = []
    for i, row in enumerate(readings):
        sent_at = row[-1] if row[-1] and row[-1].year == 2025 else _HISTORY_START
        rows.append(
            (
                i,
                *row,
                sent_at
                + timedelta(seconds=rng.choice([0, 1, 1, 2, 3.5, -4, 5 * 86400])),
            )
        )
    return rows + rng.choices(rows, k=80)


def _random_limit_changes(rng):
    rows = [
        (
            change_id,
            rng.choice(["A"] * 12 + _IDS),
            rng.choice(DEFAULT_RULES.metrics),
            rng.choice([None, 66, 72, 78, 84]),
            _maybe_null(rng, _random_grid_time(rng, _HISTORY_START, 6 * 3600, (0, 20))),
            _HISTORY_START + timedelta(days=rng.randint(1, 4)),
        )
        for change_id in rng.sample(range(1000), 110)
    ]
    return rows + rng.choices(rows, k=10)


def _random_lots(rng):
    rows = []
    for lot_id in range(150):
        step, origin = rng.choice(
            [
                (1800, _HISTORY_START),
                (1, _HISTORY_START + timedelta(days=3, seconds=-90)),
            ]
        )
        stored_from = _random_grid_time(rng, origin, step, (0, 200))
        interval = stored_from, _random_grid_time(rng, stored_from, step, (-3, 90))
        fields = (
            rng.choice(["A"] * 5 + _IDS + ["quiet"]),
            rng.choice(["seed", "resin"]),
            *interval,
            rng.randint(0, 1),
        )
        rows.append((lot_id, *(_maybe_null(rng, field) for field in fields)))
    return rows

"""Test jobs on small synthetic datasets against hand-calculated expected results."""

import math

import pytest

from depotwatch.config import HUMIDITY, TEMPERATURE
from depotwatch.plans import (
    arrival,
    batches,
    excursions,
    goods,
    limits,
    repair,
    sensor_health,
    sites,
)
from tests.support import at, body, history, collect_rows, write_tables

T, H = "temperature", "humidity"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, **tables):
        result_df = job(spark, write_tables(tmp_path, **tables), *args)
        return collect_rows(result_df.orderBy(*result_df.columns))

    return run_job


def messages(sensor, *readings):
    """Build topic rows from (warehouse_id, value, event_seconds, arrival_seconds) tuples."""
    return [
        (
            offset,
            0,
            at(arrival_seconds),
            body(sensor, warehouse_id, value, at(event_seconds)),
        )
        for offset, (warehouse_id, value, event_seconds, arrival_seconds) in enumerate(
            readings
        )
    ]


def make_hourly_readings(warehouse_id, metric, *values):
    return [
        (warehouse_id, metric, value, at(hours=hour))
        for hour, value in enumerate(values)
    ]


def test_message_salvage(run):
    epoch_seconds = int(at().timestamp())
    # Synthetic payloads; all but the first are deliberately malformed.
    payloads = [
        f'{{"gudang_id": "G1", "suhu": 70, "timestamp": {epoch_seconds}}}',
        f'{{"gudang_id": "G1", "suhu": "85", "timestamp": {epoch_seconds}}}',
        f'{{"gudang_id": "G1", "suhu": 90, "timestamp": {epoch_seconds}500}}',
        '{"GUDANG_ID": "G2", "suhu": 76.6, "timestamp": "2025-03-03T07:00:01+07:00"}',
        f'{{"gudang_id": "G1", "suhu": "warm", "timestamp": {epoch_seconds}}}',
        '{"gudang_id": "G1", "su',
    ]
    topic_rows = [
        (offset, 0, at(), payload.encode()) for offset, payload in enumerate(payloads)
    ]
    assert run(repair.message_salvage, temperature_topic=topic_rows) == [
        (T, 0, 1, "G1", 85, at(), "reading", True),
        (T, 0, 2, "G1", 90, at(0.5), "event_time", False),
        (T, 0, 3, "G2", 77, at(1), "warehouse_id, reading, event_time", False),
    ]


def test_mistyped_id_matches(run):
    raw_readings = [
        ("WH-1", 99),
        ("wh-1", 81),
        ("wh-1", 80),
        ("ＷＨ-1/B ", 70),
        ("wh-2", 99),
        ("WH-9", 99),
        (None, 99),
    ]
    readings = history(
        [(warehouse_id, T, value, at()) for warehouse_id, value in raw_readings]
    )
    warehouses = [
        (warehouse_id, None, None) for warehouse_id in ("WH-1", "WH-2", "Wh-2")
    ]
    assert run(
        repair.mistyped_id_matches, sensor_readings=readings, warehouses=warehouses
    ) == [
        ("wh-1", "WH-1", 2, 1),
        ("ＷＨ-1/B ", "WH-1", 1, 0),
    ]


def test_feed_stalls(run):
    temperature_rows = messages(
        TEMPERATURE, *(("G1", 70, 0, 30 * half_minute) for half_minute in range(2 * 20))
    )
    humidity_rows = messages(
        HUMIDITY, *(("G1", 60, 0, 60 * minute + 5) for minute in (0, 7, 12))
    )
    assert run(
        arrival.feed_stalls,
        temperature_topic=temperature_rows,
        humidity_topic=humidity_rows,
    ) == [
        (H, at(5), at(5, minutes=7), 6, 12),
        (H, at(5, minutes=12), None, 7, 14),
    ]


def test_topic_load_profile(run):
    topic_rows = [
        (0, 0, at(0), b"ab"),
        (1, 0, at(4), None),
        (0, 1, at(4.9), b"c"),
        (2, 0, at(5), b"defgh"),
    ]
    assert run(
        arrival.topic_load_profile,
        humidity_topic=[*topic_rows, (3, 0, at(days=1), b"i")],
    ) == [
        (H, at().date(), 4, 8, 3, 5, 2, 0.75),
        (H, at(days=1).date(), 1, 1, 1, 1, 1, 1.0),
    ]


def test_late_pair_backfill(run):
    # Both topics reach event time 100s before the last readings arrive, so the watermark is at 80s.
    temperature_rows = messages(
        TEMPERATURE, ("G1", 70, 100, 100), ("G2", 85, 80, 110), ("G2", 86, 81, 110)
    )
    humidity_rows = messages(HUMIDITY, ("G1", 60, 100, 100), ("G2", 75, 84, 84))
    assert run(
        batches.late_pair_backfill,
        temperature_topic=temperature_rows,
        humidity_topic=humidity_rows,
    ) == [
        (
            "G2",
            85,
            75,
            at(84),
            "Bahaya tinggi! Barang berisiko rusak",
            "[PERINGATAN KRITIS]",
            True,
            False,
        )
    ]


def test_resend_audit(run):
    versions = [(1, 70, 0), (1, 70, 0), (2, 70, 0), (3, 70, 1), (4, 71, 1)]
    versions += [(5, 80, 2), (6, 81, 2), (7, None, 2), (8, 9, 3)]
    readings = [
        (reading_id, "G1", T, value, at(event_seconds), at(9))
        for reading_id, value, event_seconds in versions
    ]
    assert run(sensor_health.resend_audit, sensor_readings=readings) == [
        ("G1", T, 4, 1, 4, 2, 1)
    ]


def test_sensor_outages(run):
    rows = []
    for hour in range(30):
        event_time = at(hours=hour)
        in_fault_window = 10 <= hour < 20
        rows.append(("late", event_time, at(days=31 * in_fault_window, hours=hour)))
        rows.append(
            (
                "reset",
                event_time.replace(year=2000) if in_fault_window else event_time,
                event_time,
            )
        )
        rows += [] if in_fault_window else [("down", event_time, event_time)]
    readings = [
        (reading_id, warehouse_id, T, 70, *timestamps)
        for reading_id, (warehouse_id, *timestamps) in enumerate(rows)
    ]
    last_reset_time = at(hours=19).replace(year=2000)
    assert run(sensor_health.sensor_outages, sensor_readings=readings) == [
        ("down", T, at(hours=9), at(hours=20), 660, 60, False),
        (
            "reset",
            T,
            last_reset_time,
            at(),
            (at() - last_reset_time).total_seconds() / 60,
            60,
            True,
        ),
        ("reset", T, at(hours=9), at(hours=20), 660, 60, True),
    ]


def test_clock_correction_what_if(run):
    # Both humidity clocks are one minute slow, but G2 has too few readings to estimate the skew.
    rows = [
        (warehouse_id, metric, 60, at(-lag_seconds, hours=hour), at(1, hours=hour))
        for warehouse_id, num_hours in (("G1", 10), ("G2", 9))
        for metric, lag_seconds in ((T, 0), (H, 60))
        for hour in range(num_hours)
    ]
    readings = [(reading_id, *row) for reading_id, row in enumerate(rows)]
    assert run(sensor_health.clock_correction_what_if, sensor_readings=readings) == [
        ("G1", 20, 20, 0),
        ("G2", 18, 18, 18),
    ]


def test_live_distribution_drift(run):
    historical_readings = history(
        make_hourly_readings("G1", T, *[70] * 20, *[72] * 20, -127)
        + make_hourly_readings("few", T, *[70] * 29)
    )
    live_readings = (
        [("G1", 70)] * 8 + [("G1", 72)] * 8 + [("G1", 75)] * 16 + [("few", 70)] * 30
    )
    topic_rows = messages(TEMPERATURE, *((*reading, 0, 0) for reading in live_readings))
    assert run(
        sensor_health.live_distribution_drift,
        sensor_readings=historical_readings,
        temperature_topic=topic_rows,
    ) == [("G1", T, 40, 32, 2.0, 0.5)]


def test_site_wide_incidents(run):
    readings = [
        *make_hourly_readings("A", T, 81, 90, 70, 85, 85),
        *make_hourly_readings("B", T, 82, 83, 99, 32767, 85),
        *make_hourly_readings("C", T, 70, 84, 70, 70, 70),
        *make_hourly_readings("D", T, 70, 70, 70, 70, 70),
        ("E", T, 70, at(hours=4)),
    ]
    warehouses = [(warehouse_id, "site", None) for warehouse_id in "ABCDE"]
    assert run(
        sites.site_wide_incidents,
        sensor_readings=history(readings),
        warehouses=warehouses,
    ) == [("site", T, at(), at(hours=2), 5, 3, 90)]


def test_recovery_curve(run):
    # Two excursions end after one hour, one is right-censored (still high) at two hours, and one ends after three.
    readings = [
        *make_hourly_readings("A", T, 90, 70, 90, 70),
        *make_hourly_readings("B", T, 90, 90, 90),
        *make_hourly_readings("C", T, 90, 90, 90, 70),
    ]
    warehouses = [(warehouse_id, None, "East") for warehouse_id in "ABC"]
    assert run(
        excursions.recovery_curve,
        sensor_readings=history(readings),
        warehouses=warehouses,
    ) == [
        ("East", T, 2, 4, 2, 0.5),
        ("East", T, 3, 2, 0, 0.5),
        ("East", T, 4, 1, 1, 0.0),
    ]


def test_alarm_margin_what_if(run):
    readings = history(make_hourly_readings("G1", T, 81, 80, 81, 78, 82, 77, 81, 85))
    assert run(limits.alarm_margin_what_if, (0, 2, 3, 4), sensor_readings=readings) == [
        (T, 0, 5, 4),
        (T, 2, 5, 3),
        (T, 3, 5, 2),
        (T, 4, 5, 1),
    ]


def test_limit_change_impact(run):
    limit_schedule = [(1, 85, 1), (2, 75, 4), (3, None, 6), (4, 60, 99)]
    changes = [
        (change_id, "G1", T, limit, at(hours=hour), at())
        for change_id, limit, hour in limit_schedule
    ]
    readings = history(make_hourly_readings("G1", T, 99, 82, 86, 70, 76, 81, 99))
    assert run(
        limits.limit_change_impact, sensor_readings=readings, limit_changes=changes
    ) == [
        (1, "G1", T, at(hours=1), 85, 3, 1, 1, 0),
        (2, "G1", T, at(hours=4), 75, 2, 2, 0, 1),
        (4, "G1", T, at(hours=99), 60, 0, 0, 0, 0),
    ]


def stay(lot_id, start_hour, end_hour):
    return (
        lot_id,
        "G1",
        "grain",
        at(hours=start_hour),
        end_hour and at(hours=end_hour),
        None,
    )


def test_lot_kinetic_temperature(run):
    lots = [stay(1, 0, 3), stay(2, 3, None), stay(3, 9, 10)]
    readings = history(make_hourly_readings("G1", T, 20, 40, -127, 25))
    expected_kinetic_temp = (
        10_000
        / -math.log((math.exp(-10_000 / 293.15) + math.exp(-10_000 / 313.15)) / 2)
        - 273.15
    )
    assert round(expected_kinetic_temp, 1) == 34.4
    assert run(
        goods.lot_kinetic_temperature, sensor_readings=readings, stored_lots=lots
    ) == [
        (1, 2, 30, pytest.approx(expected_kinetic_temp)),
        (2, 1, 25, pytest.approx(25)),
    ]


def test_lot_recall_list(run):
    readings = history(
        [
            *make_hourly_readings("G1", T, 85, 85, 85, 80),
            *make_hourly_readings("G1", H, 75, 70, 75, 75),
            ("G1", H, 71, at(10)),
        ]
    )
    lots = [stay(1, 0, 2), stay(2, 0, None), stay(3, 1, 2), stay(4, 3, None)]
    assert run(goods.lot_recall_list, sensor_readings=readings, stored_lots=lots) == [
        (1, "G1", "grain", 2, at(), at(10)),
        (2, "G1", "grain", 3, at(), at(hours=2)),
    ]


def test_stock_at_risk(run):
    readings = history(
        [
            *make_hourly_readings("G1", T, 70, 81, 88, 70, 70, 83),
            *make_hourly_readings("empty", T, 99),
        ]
    )
    lots = [
        stay(1, 0, 1),
        stay(2, 2, 4),
        stay(3, 0, None),
        stay(4, 3, 5),
        stay(5, 2, 1),
    ]
    assert run(goods.stock_at_risk, sensor_readings=readings, stored_lots=lots) == [
        ("G1", T, at(hours=1), at(hours=2), 88, 2),
        ("G1", T, at(hours=5), at(hours=5), 83, 1),
    ]


def test_condensation_risk(run):
    # At 100% humidity the dew point equals the air temperature. At 30 °C and 50%, reference tables give 18.4 °C.
    readings = history(
        [
            *make_hourly_readings("G1", T, 20, 22, 30, 30),
            *make_hourly_readings("G1", H, 100, 0, 100, 50),
        ]
    )
    assert run(goods.condensation_risk, sensor_readings=readings) == [
        ("G1", at(), pytest.approx(20), None, False),
        ("G1", at(hours=2), pytest.approx(30), 21, True),
        ("G1", at(hours=3), pytest.approx(18.4, abs=0.05), 24, False),
    ]

"""Test the streaming jobs across micro-batches, restarts and retries."""

import random
from datetime import timedelta
from unittest.mock import Mock

import pytest

from depotwatch.config import Rules
from depotwatch.streaming import alarms, coverage, own_limits, windows
from tests.support import Feed, at, history, collect_rows, write_table

DAY = 86_400


def generate_traffic(rng, threshold):
    """Generate seven minutes of out-of-order readings, with some duplicates, all within the allowed lateness."""
    warehouse_ids = ["busy"] * 150 + ["sparse"] * 12 + ["rare"] * 3
    readings = [
        (warehouse_id, threshold + rng.randint(-4, 12), rng.randrange(420))
        for warehouse_id in warehouse_ids
    ]
    return [
        (*reading, reading[-1] + rng.randrange(19))
        for reading in readings + rng.sample(readings, 30)
    ]


@pytest.mark.parametrize(
    ("watch", "column", "expected"),
    [
        (windows.watch_minute_stats, "readings", [10]),
        (windows.watch_sustained_alerts, "alerts", [10, 10, 10]),
        (windows.watch_alert_sessions, "temperature_alerts", [10]),
    ],
    ids=["minutes", "sustained", "sessions"],
)
def test_clock_skew_does_not_close_windows_early_and_late_readings_are_dropped(
    spark, tmp_path, watch, column, expected
):
    feed = Feed(spark, tmp_path)
    feed.send([("ahead", 95, 5 * 3600, 0)])
    feed.run(watch)
    on_time, late = (
        [(warehouse_id, 95, start + second, 9) for second in range(10)]
        for warehouse_id, start in (("G1", 0), ("late", -900))
    )
    feed.send([*on_time, *late])
    result_df = feed.run(watch).filter("warehouse_id != 'ahead'")
    assert collect_rows(result_df, "warehouse_id", column) == [
        ("G1", count) for count in expected
    ]


def test_silence_is_reported_before_sensor_resumes(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send([("G1", None, 0)], [("G2", 50, 60)])
    assert collect_rows(feed.run(alarms.watch_silences)) == []
    feed.send([], [("G2", 50, 61)])
    assert collect_rows(feed.run(alarms.watch_silences)) == [
        ("G1", "temperature", at(0), None)
    ]
    feed.send([], [("G2", 50, 70)])
    feed.run(alarms.watch_silences)
    feed.send([("G1", 70, 90)])
    assert collect_rows(feed.run(alarms.watch_silences)) == [
        ("G1", "temperature", at(0), at(90))
    ]
    changelog_df = spark.read.parquet(f"{feed.out_dir}/silences").orderBy(
        "batch_id", "change"
    )
    assert collect_rows(changelog_df, "batch_id", "resumed_at", "change") == [
        (1, None, 1),
        (3, None, -1),
        (3, at(90), 1),
    ]


def test_alarms_drop_only_late_readings_despite_clock_skew(spark, tmp_path, caplog):
    feed = Feed(spark, tmp_path)
    feed.send(
        [
            ("G1", 81, 0),
            *(("G1", 79, second) for second in range(1, 101)),
            ("ahead", 50, 86_400, 100),
        ]
    )
    feed.run(alarms.watch_alarms)
    # State holds G1's last finalized readings outside and within the margin, its pending readings, and the future-dated one.
    assert (
        spark.read.parquet(f"{feed.out_dir}/progress/alarms_carried/*").count()
        == 2 + 20 + 1
    )
    feed.send([("G1", 60, 80, 101), ("G1", 82, 102), ("G1", 78, 103), ("G1", 77, 104)])
    transitions = collect_rows(
        feed.run(alarms.watch_alarms), "event_time", "transition"
    )
    assert sorted(transitions) == [(at(0), "raised"), (at(104), "cleared")]
    assert "alarms drops 1 late readings in batch 1" in caplog.messages


def test_limit_change_applies_from_next_batch_and_is_cached(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, tmp_path, Rules(report_interval=timedelta(0)))
    limits_spy = Mock(wraps=own_limits.OwnLimits)
    monkeypatch.setattr(own_limits, "OwnLimits", limits_spy)
    with feed.subscribe(live=True) as run:
        read_alerts = own_limits.watch_own_limits(run, feed.data_dir)
        for value, changes in (
            (75, []),
            (76, [(1, "G1", "temperature", 70, at(0), at(0))]),
            (71, None),
        ):
            if changes is not None:
                write_table(feed.data_dir, "limit_changes", changes)
            feed.send([("G1", value, 5), ("G2", value + 5, 5)])
            run.catch_up()
    alerts = sorted(
        collect_rows(read_alerts(), "warehouse_id", "reading", "applied_limit")
    )
    assert alerts == [("G1", 71, 70), ("G1", 76, 70), ("G2", 81, 80)]
    assert limits_spy.call_count == 2


def test_unmatched_reading_is_written_after_join_window_expires(spark, tmp_path):
    feed = Feed(spark, tmp_path)

    def read_sink_rows():
        return collect_rows(
            spark.read.parquet(f"{feed.out_dir}/outer_status"), "warehouse_id", "state"
        )

    feed.send([("G1", 99, 0), ("G2", 70, 5)], [("G2", 60, 5)])
    assert feed.run(coverage.watch_outer_status).count() == 2
    assert read_sink_rows() == [("G2", "safe")]
    feed.send([("G3", 70, 31)], [("G3", None, 31)])
    assert feed.run(coverage.watch_outer_status).count() == 3
    assert sorted(read_sink_rows()) == [
        ("G1", "no_humidity"),
        ("G2", "safe"),
        ("G3", "unknown"),
    ]


def test_normal_readings_retract_sustained_alert(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.send([("G1", 90, second) for second in range(5)])
    assert feed.run(windows.watch_sustained_alerts).count() == 3
    feed.send([("G1", 70, 5), ("G1", 70, 6)])
    assert feed.run(windows.watch_sustained_alerts).count() == 0

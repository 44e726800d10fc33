"""Tests for persisted output tables: reruns, partial reruns, merges and interrupted loads."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from depotwatch.files import ManagedDirectory
from depotwatch.plans import fleet, limits, retention, upkeep
from depotwatch.scratch import Scratch, fresh_path, materialize, workspace
from depotwatch.sources.tables import LIMIT_CHANGES, READINGS
from tests.support import (
    assert_matches_definition,
    at,
    collect_multiset,
    make_df,
    history,
    collect_rows,
    count_rows_written,
    write_tables,
)

DAY = 86_400


def write_readings(data_dir, *rows):
    return write_tables(data_dir, sensor_readings=history(rows))


def make_pair(temperature, temperature_time, humidity_time):
    return ("G1", "temperature", temperature, at(temperature_time)), (
        "G1",
        "humidity",
        60,
        at(humidity_time),
    )


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduped = upkeep.deduplicate_readings(READINGS.read(spark, awkward_dir)).drop(
        "versions"
    )
    assert collect_multiset(upkeep.deduplicate_readings(deduped)) == collect_multiset(
        deduped.withColumn("versions", F.lit(1))
    )


def test_hourly_rollup_resumes_mid_week(spark, awkward_dir, tmp_path):
    initial_df = READINGS.read(spark, awkward_dir).filter(
        F.col("ingest_time") < at(days=-13)
    )
    initial_df.write.parquet(READINGS.path(str(tmp_path)))
    assert upkeep.hourly_rollup_merge(spark, str(tmp_path), str(tmp_path)).count() > 0
    resumed_df = upkeep.hourly_rollup_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(upkeep.hourly_rollup_merge, resumed_df, awkward_dir)


def test_hourly_rollup_merges_late_rows_with_equal_or_earlier_timestamps(
    spark, tmp_path
):
    def run_rollup(name, *rows):
        return upkeep.hourly_rollup_merge(
            spark, write_readings(tmp_path / name, *rows), str(tmp_path / "out")
        )

    initial_rows = [("G1", "temperature", 70, at(weeks=week)) for week in range(3)]
    all_rows = [
        *initial_rows,
        ("G1", "temperature", 90, at(weeks=2)),
        ("G1", "temperature", 60, at()),
    ]
    run_rollup("first", *initial_rows)
    assert (
        count_rows_written(lambda: run_rollup("later", *all_rows), tmp_path / "out")
        == 2
    )
    assert (
        count_rows_written(lambda: run_rollup("later", *all_rows), tmp_path / "out")
        == 0
    )
    hourly_rows = collect_rows(
        run_rollup("later", *all_rows).orderBy("hour_start"),
        "readings",
        "alerts",
        "mean_reading",
    )
    assert hourly_rows == [(2, 0, 65.0), (1, 0, 70.0), (2, 1, 80.0)]


def test_hourly_rollup_scans_history_once(spark, tmp_path, monkeypatch):
    data_dir = write_readings(
        tmp_path, *(("G1", "temperature", 70, at(weeks=week)) for week in range(3))
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    readings = READINGS.read(spark, data_dir).mapInArrow(
        count_scanned_rows, READINGS.schema
    )
    monkeypatch.setattr(type(READINGS), "read", lambda *_: readings)
    assert (
        upkeep.hourly_rollup_merge(spark, data_dir).count() == rows_scanned.value == 3
    )


def test_limit_merge_writes_only_opened_or_closed_periods(spark, tmp_path):
    def make_changes(num_warehouses, day):
        rows = [
            (day * 10**6 + n, f"G{n}", "humidity", 60, at(days=day), at(days=day))
            for n in range(num_warehouses)
        ]
        return make_df(spark, "limit_changes", rows)

    table = limits.period_table(spark, str(tmp_path))
    limits.merge_changes(table, make_changes(10_000, 0).union(make_changes(10_000, 1)))
    assert (
        count_rows_written(
            lambda: limits.merge_changes(table, make_changes(40, 2)), tmp_path
        )
        == 2 * 40
    )
    assert (
        count_rows_written(
            lambda: limits.merge_changes(table, make_changes(40, 2)), tmp_path
        )
        == 0
    )
    assert collect_multiset(table.read(), "valid_until") == {
        (at(days=1),): 10_000,
        (at(days=2),): 40,
        (None,): 10_000,
    }


@pytest.mark.parametrize("step", ["BatchLog.write", "replace_days", "replace_day"])
def test_interrupted_retention_loses_no_rows_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch, step
):
    def fail(*_):
        raise OSError("lost the connection")

    def run_retention():
        return retention.history_retention(
            spark, data_dir, str(tmp_path / "out"), cutoff=at(days=2, hours=1)
        )

    times = at(), at(days=1), at(days=1, hours=1), at(days=2), at(days=2, hours=1)
    readings = history([("G1", "humidity", 60, time) for time in times])
    damaged_lot = 1, "G1", None, at(days=1), at(days=1, hours=1), 1
    data_dir = write_tables(
        tmp_path / "data",
        sensor_readings=readings + readings[:2],
        stored_lots=[damaged_lot],
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the connection"
    ):
        patch.setattr(f"depotwatch.plans.retention.{step}", fail)
        run_retention()
    expected = {
        (0, "archived"): 2,
        (1, "held"): 2,
        (2, "archived"): 1,
        (3, "archived"): 1,
        (4, "recent"): 1,
    }
    assert collect_multiset(run_retention(), "reading_id", "tier") == expected
    assert count_rows_written(run_retention, tmp_path / "out") == 0


def test_retention_rejects_unmanaged_history_directory(spark, empty_dir, tmp_path):
    (tmp_path / "history").mkdir()
    with pytest.raises(FileExistsError):
        retention.history_retention(spark, empty_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (upkeep.history_compaction, "compacted_readings"),
        (retention.history_retention, "archive/batch_id=0"),
    ],
)
def test_job_rejects_output_directory_with_unmanaged_files(
    spark, empty_dir, tmp_path, job, folder
):
    unmanaged_file = tmp_path / folder / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError):
        job(spark, empty_dir, str(tmp_path))
    assert unmanaged_file.read_text() == "mine"


def test_incremental_limit_periods_match_full_load(spark, awkward_dir, tmp_path):
    changes = LIMIT_CHANGES.read(spark, awkward_dir)
    table = limits.period_table(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 0):
        limits.merge_changes(table, changes.filter(F.col("change_id") % 3 == batch_id))
    full_load_df = limits.limit_periods(changes)
    assert collect_multiset(table.read(), *full_load_df.columns) == collect_multiset(
        full_load_df
    )


def test_weekly_estimates_reuse_sketches_from_earlier_runs(spark, tmp_path):
    for day, warehouse_id in ((0, "G1"), (6, ""), (7, "")):
        data_dir = write_readings(
            tmp_path / str(day), (warehouse_id, "humidity", 99, at(days=day))
        )
        estimates = fleet.approx_alerting_warehouses(
            spark, data_dir, str(tmp_path / "out")
        )
    assert collect_rows(
        estimates.orderBy("event_date"), "day_warehouses", "week_warehouses"
    ) == [(1, 1), (1, 2), (1, 1)]


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(fresh_path(session)).is_relative_to(tmp_path)
    with Scratch(session) as scratch:
        assert scratch.save(session.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_workspace_cleanup_deletes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with workspace(spark):
        workspace_dir = Path(fresh_path(spark)).parent
        assert materialize(existing_df).count() == 3
        assert list(workspace_dir.rglob("*.parquet"))
    assert not workspace_dir.exists() and not Path(fresh_path(spark)).is_relative_to(
        workspace_dir
    )
    assert existing_df.count() == 3


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))

"""Test that task count, not task size, grows with the input, regardless of the session's shuffle partition count."""

import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from depotwatch.models import risk
from depotwatch.operators.skew import (
    GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    repartition_and_aggregate,
    find_skewed_keys,
)
from depotwatch.plans import excursions, goods, pairs, sensor_health, series
from depotwatch.scratch import Scratch
from depotwatch.sources.tables import READINGS
from tests.support import (
    assert_matches_definition,
    at,
    collect_rows,
    write_table,
    write_tables,
)

ROWS, TASK_ROWS = 2_400, 200


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(TASK_ROWS_SETTING, TASK_ROWS)
    spark.conf.set(GROUP_ROWS_SETTING, TASK_ROWS)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(params=[20, 1], ids=["fleet", "crowded"])
def history_dir(request, tmp_path, small_tasks):
    """Write three days of readings and some lots, for either many warehouses or a single one."""
    rng, readings, lots = random.Random(7), [], []
    for reading_id in range(ROWS):
        poll, metric_idx = divmod(reading_id, 2)
        seconds = poll * 215 + rng.randint(0, 15)
        value = rng.choices([60, 62, 75, 95], [20, 20, 1, 2])[0]
        sensor = f"G{poll % request.param}", ("temperature", "humidity")[metric_idx]
        readings.append(
            (
                reading_id,
                *sensor,
                value,
                at(seconds),
                at(seconds + 6 * metric_idx + rng.randint(0, 4)),
            )
        )
    for lot_id in range(40):
        stored_until = at(hours=lot_id + 20) if lot_id % 5 else None
        lots.append(
            (
                lot_id,
                f"G{lot_id % request.param}",
                "grain",
                at(hours=lot_id),
                stored_until,
                lot_id % 2,
            )
        )
    return write_tables(tmp_path, sensor_readings=readings, stored_lots=lots)


@pytest.fixture
def stocked_dir(history_dir):
    """Write many lots to ``history_dir``. Some share a start or end time, are still stored or have no readings."""
    rng, lots = random.Random(11), []
    for lot_id in range(ROWS // 2):
        start = rng.randrange(1_200) * 215
        stored_until = at(start + rng.randrange(-5, 900) * 43) if lot_id % 5 else None
        lots.append(
            (
                lot_id,
                rng.choice(["G0"] * 8 + ["G1", "silent"]),
                "grain",
                at(start),
                stored_until,
                lot_id % 2,
            )
        )
    write_table(history_dir, "stored_lots", lots)
    return history_dir


@pytest.fixture
def explained_saves(monkeypatch):
    """Print the plan of every intermediate table."""
    original_save = Scratch.save

    def explain_and_save(scratch, df, by=None):
        df.explain()
        return original_save(scratch, df, by)

    monkeypatch.setattr(Scratch, "save", explain_and_save)


@pytest.fixture
def unsized_keys(spark, explained_saves, capsys):
    """Yield a function that finds the keys of shuffles that use the session's default partition count.

    It checks the plans of both the result and its intermediate tables.
    """
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def find_shuffle_keys(result):
        result.explain()
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), ", capsys.readouterr().out
        )
        assert shuffles
        return {
            key
            for keys, partitions in shuffles
            if partitions == default_partitions
            for key in re.findall(r"(\w+)#", keys)
        }

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield find_shuffle_keys
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_stage_task_count(spark, action):
    """Run ``action`` and return the highest task count of any stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def assert_parallelized(spark, job, data_dir):
    assert (
        max_stage_task_count(
            spark,
            lambda: assert_matches_definition(job, job(spark, data_dir), data_dir),
        )
        >= ROWS / TASK_ROWS
    )


def test_skew_threshold_is_capped_for_large_tables(spark):
    df = spark.range(3_000_000).selectExpr("id % 5 AS key")
    assert find_skewed_keys(df, ["key"]) is not None


@pytest.mark.parametrize(
    "job",
    [
        sensor_health.clock_correction_what_if,
        pairs.pairing_coverage,
        pairs.daily_status_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_pair_counts_are_parallelized(spark, history_dir, job):
    assert_parallelized(spark, job, history_dir)


def test_clock_drift_fit_is_parallelized(spark, history_dir):
    assert_parallelized(spark, sensor_health.clock_drift_fit, history_dir)


def test_nearest_humidity_lookup_is_parallelized(spark, history_dir):
    assert_parallelized(spark, pairs.nearest_humidity_status, history_dir)


def test_lot_exposure_is_parallelized(spark, history_dir):
    assert_parallelized(spark, goods.lot_exposure, history_dir)


def test_smoothing_is_parallelized(spark, history_dir):
    assert_parallelized(spark, series.smoothed_readings, history_dir)


def test_rolling_anomalies_are_parallelized(spark, history_dir):
    assert_parallelized(spark, series.rolling_anomalies, history_dir)


def test_status_changes_are_parallelized(spark, history_dir):
    assert_parallelized(spark, excursions.status_changes, history_dir)


def test_lot_risk_is_parallelized_without_changing_scores(spark, history_dir):
    risks = []

    def score():
        risks.append(
            dict(
                collect_rows(
                    risk.lot_damage_risk(spark, history_dir, cutoff=at(hours=45))
                )
            )
        )
        return risks[-1]

    assert max_stage_task_count(spark, score) >= ROWS / TASK_ROWS
    spark.conf.unset(TASK_ROWS_SETTING)
    assert score() == pytest.approx(risks[0], abs=1e-5)


def test_kinetic_temperature_is_parallelized(spark, history_dir):
    # The job reads only temperatures, so relabel the humidity readings as temperatures.
    temperatures = collect_rows(
        READINGS.read(spark, history_dir).replace("humidity", "temperature", "metric")
    )
    write_table(history_dir, READINGS.name, temperatures)
    assert_parallelized(spark, goods.lot_kinetic_temperature, history_dir)


@pytest.mark.parametrize("size", [0, ROWS], ids=["few", "many"])
def test_duplicates_across_partitions_are_aggregated_to_one_row(
    spark, small_tasks, size
):
    df = spark.range(ROWS, numPartitions=5).selectExpr(
        "nullif(least(id, 2), 0) AS key", "1 AS copies", "id AS last"
    )
    result = repartition_and_aggregate(
        df,
        ["key"],
        [F.sum("copies").alias("copies"), F.max("last").alias("last")],
        size,
    )
    assert collect_rows(result.orderBy("key")) == [
        (None, 1, 0),
        (1, 1, 1),
        (2, ROWS - 2, ROWS - 1),
    ]


def test_lot_exposure_shuffles_scale_with_input(spark, stocked_dir, unsized_keys):
    result = goods.lot_exposure(spark, stocked_dir)
    assert unsized_keys(result) <= {"warehouse_id", "_slice"}
    assert assert_matches_definition(goods.lot_exposure, result, stocked_dir)


@pytest.mark.parametrize(
    "job",
    [series.smoothed_readings, series.rolling_anomalies, excursions.alert_episodes],
    ids=lambda job: job.__name__,
)
def test_series_event_time_shuffles_scale_with_input(
    spark, history_dir, unsized_keys, job
):
    result = job(spark, history_dir)
    assert "event_time" not in unsized_keys(result)
    assert assert_matches_definition(job, result, history_dir)


def test_status_change_shuffles_scale_with_input(spark, history_dir, unsized_keys):
    readings = collect_rows(READINGS.read(spark, history_dir))
    resent_readings = [
        (ROWS + row[0], *row[1:3], row[3] + 15, *row[4:]) for row in readings[::7]
    ]
    write_table(history_dir, READINGS.name, readings + resent_readings)
    result = excursions.status_changes(spark, history_dir)
    assert unsized_keys(result) <= {"warehouse_id", "_slice"}
    assert assert_matches_definition(excursions.status_changes, result, history_dir)


def test_lot_risk_shuffles_scale_with_input_without_changing_scores(
    spark, stocked_dir, unsized_keys
):
    result = risk.lot_damage_risk(spark, stocked_dir, cutoff=at(hours=45))
    assert not unsized_keys(result) & {
        "event_time",
        "segment",
        "span_start",
        "span_end",
        "run",
        "lot_id",
    }
    risks = dict(collect_rows(result))
    spark.conf.unset(TASK_ROWS_SETTING)
    spark.conf.unset(GROUP_ROWS_SETTING)
    baseline_risks = dict(
        collect_rows(risk.lot_damage_risk(spark, stocked_dir, cutoff=at(hours=45)))
    )
    assert risks and risks == pytest.approx(baseline_risks, abs=1e-5)


def test_kinetic_temperature_shuffles_scale_with_input(
    spark, stocked_dir, unsized_keys
):
    result = goods.lot_kinetic_temperature(spark, stocked_dir)
    assert unsized_keys(result) <= {"warehouse_id", "_slice"}
    assert assert_matches_definition(goods.lot_kinetic_temperature, result, stocked_dir)


def test_ageing_is_computed_only_after_sort(
    spark, awkward_dir, explained_saves, capsys
):
    goods.lot_kinetic_temperature(spark, awkward_dir)
    after_sort, before_sort = capsys.readouterr().out.split("+- Sort ")
    assert "EXP(" in after_sort and "EXP(" not in before_sort

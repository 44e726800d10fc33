"""Model tests: accuracy on held-out data, data leakage, and detection of faults injected into synthetic series."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotwatch.models import (
    DEFAULT_CUTOFF,
    faults,
    forecast,
    level_shifts,
    profiles,
    risk,
)
from depotwatch.sources.tables import LOTS, READINGS
from tests.support import at, make_df, query_duckdb, make_readings_df, collect_rows

HOURLY_SQL = f"""
    WITH hours AS (
        SELECT warehouse_id, metric, date_trunc('hour', event_time) AS hour_start, avg(reading) AS mean,
            max(reading) AS peak, hour_start < TIMESTAMPTZ '{DEFAULT_CUTOFF}' AS is_past
        FROM sensor_readings
        WHERE reading BETWEEN 0 AND 120 AND warehouse_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    ),
    averages AS (
        SELECT warehouse_id, metric, avg(mean) AS average FROM hours WHERE is_past GROUP BY ALL HAVING count(*) >= 48
    )"""


def number(data_dir, sql, **results):
    return query_duckdb(data_dir, f"{HOURLY_SQL} {sql}", **results)[0][0].as_py()


def error_vs_mean_baseline(data_dir, result, metric):
    sql = f"""
        SELECT avg(abs({result.columns[-1]} - mean)) / avg(abs(average - mean))
        FROM result JOIN hours USING (warehouse_id, hour_start) JOIN averages USING (warehouse_id, metric)
        WHERE metric = '{metric}'"""
    return number(data_dir, sql, result=result)


def assert_ranks_and_is_calibrated(scored, within):
    probabilities = scored["risk"].to_numpy()
    labels = scored["outcome"].to_numpy().astype(bool)
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() >= 0.8
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=within)


def assert_same_predictions(left, right):
    left, right = (
        {row[:-1]: row[-1] for row in collect_rows(result)} for result in (left, right)
    )
    assert left and left == pytest.approx(right, abs=1e-8)


def inject_level_shift(readings, condition):
    return readings.withColumn(
        "reading", F.when(condition, F.col("reading") - 9).otherwise(F.col("reading"))
    )


def test_temperature_forecast(spark, medium_dir):
    result = forecast.temperature_forecast(spark, medium_dir)
    assert result.count() == 72 * number(
        medium_dir, "SELECT count(*) FROM averages WHERE metric = 'temperature'"
    )
    assert error_vs_mean_baseline(medium_dir, result, "temperature") < 0.8
    perturbed_df = inject_level_shift(
        READINGS.read(spark, medium_dir), F.col("event_time") >= DEFAULT_CUTOFF
    )
    assert_same_predictions(
        result, forecast.forecast_temperature(perturbed_df, DEFAULT_CUTOFF)
    )


def test_backtest_matches_forecast_errors(spark, medium_dir):
    errors_sql = f"""{HOURLY_SQL}
        SELECT date_diff('hour', TIMESTAMPTZ '{DEFAULT_CUTOFF}', hour_start) + 1, count(*),
            avg(abs(forecast - mean)), avg(forecast - mean), avg(abs(average - mean))
        FROM result JOIN hours USING (warehouse_id, hour_start) JOIN averages USING (warehouse_id, metric)
        WHERE metric = 'temperature' GROUP BY ALL ORDER BY ALL"""
    expected = query_duckdb(
        medium_dir, errors_sql, result=forecast.temperature_forecast(spark, medium_dir)
    )
    actual = sorted(collect_rows(forecast.forecast_backtest(spark, medium_dir)))
    assert len(actual) == 72
    assert np.array(actual) == pytest.approx(expected.to_pandas().to_numpy())


def test_humidity_estimate(spark, medium_dir):
    result = forecast.humidity_estimate(spark, medium_dir)
    expected_count_sql = """
        SELECT count(*) FROM hours JOIN averages USING (warehouse_id)
        WHERE NOT is_past AND hours.metric = 'temperature' AND averages.metric = 'humidity'"""
    assert result.count() == number(medium_dir, expected_count_sql)
    assert error_vs_mean_baseline(medium_dir, result, "humidity") < 0.85
    is_known = (F.col("metric") == "temperature") | (
        F.col("event_time") < DEFAULT_CUTOFF
    )
    known_readings = READINGS.read(spark, medium_dir).where(is_known)
    assert_same_predictions(
        result, forecast.estimate_humidity(known_readings, DEFAULT_CUTOFF)
    )


def test_breach_warnings(spark, medium_dir):
    result = risk.breach_early_warning(spark, medium_dir)
    outcomes_sql = f"""{HOURLY_SQL}
        SELECT risk, coalesce(next_peak > 80, false) AS outcome
        FROM (
            SELECT *, max(peak) OVER (
                PARTITION BY warehouse_id ORDER BY epoch(hour_start) RANGE BETWEEN 1 FOLLOWING AND 10800 FOLLOWING
            ) AS next_peak
            FROM hours WHERE metric = 'temperature' AND NOT is_past QUALIFY peak <= 80
        ) LEFT JOIN result USING (warehouse_id, hour_start)"""
    scored = query_duckdb(medium_dir, outcomes_sql, result=result)
    assert len(scored) == result.count()
    assert_ranks_and_is_calibrated(scored, within=0.03)

    now = DEFAULT_CUTOFF + timedelta(hours=2)
    perturbed_df = inject_level_shift(
        READINGS.read(spark, medium_dir), F.col("event_time") >= now
    )
    is_past = F.col("hour_start") < now
    assert_same_predictions(
        result.where(is_past),
        risk.predict_breach_risk(perturbed_df, DEFAULT_CUTOFF).where(is_past),
    )


def test_lot_risk(spark, medium_dir):
    result = risk.lot_damage_risk(spark, medium_dir)
    lots = LOTS.read(spark, medium_dir)
    is_past = F.coalesce(F.col("stored_until") < DEFAULT_CUTOFF, F.lit(False))
    assert sorted(collect_rows(result.dropna(), "lot_id")) == sorted(
        collect_rows(lots.where(~is_past), "lot_id")
    )
    outcomes_sql = "SELECT risk, damaged AS outcome FROM result JOIN stored_lots USING (lot_id) WHERE damaged IS NOT NULL"
    assert_ranks_and_is_calibrated(
        query_duckdb(medium_dir, outcomes_sql, result=result), within=0.05
    )
    masked_lots = lots.withColumn("damaged", F.when(is_past, F.col("damaged")))
    assert_same_predictions(
        result,
        risk.score_lots(masked_lots, READINGS.read(spark, medium_dir), DEFAULT_CUTOFF),
    )


def test_lot_risk_distinguishes_rarest_of_twenty_categories(spark):
    labelled_lots = [
        (f"kind {category}", lot < 3) for category in range(19) for lot in range(30)
    ] + [("rarest", True)] * 12
    rows = [
        (category, at(days=-30), at(days=-29), int(damaged))
        for category, damaged in labelled_lots
    ]
    rows += [
        (category, at(), at(days=1), None)
        for category in ("kind 7", "rarest", "never seen")
    ]
    lots = make_df(
        spark, "stored_lots", [(lot_id, "G1", *row) for lot_id, row in enumerate(rows)]
    )
    scored = risk.score_lots(lots, make_readings_df(spark, []), DEFAULT_CUTOFF).orderBy(
        "lot_id"
    )
    common_risk, rarest_risk, unseen_risk = (
        probability for (probability,) in collect_rows(scored, "risk")
    )
    assert (common_risk, unseen_risk) == pytest.approx(
        (0.1, 69 / 582), abs=0.01
    ) and rarest_risk > 0.9


@pytest.mark.parametrize(
    "job",
    [
        forecast.temperature_forecast,
        forecast.humidity_estimate,
        risk.breach_early_warning,
        risk.lot_damage_risk,
    ],
    ids=lambda job: job.__name__,
)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, job):
    predictions = [
        row[-1]
        for row in job(spark, awkward_dir, cutoff=at(days=-13))
        .drop("hour_start")
        .collect()
    ]
    assert predictions and all(map(math.isfinite, predictions))


def test_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    means_sql = """
        SELECT warehouse_id, list(mean ORDER BY of_day) AS means
        FROM (
            SELECT warehouse_id, hour(event_time) AS of_day, avg(reading) AS mean FROM sensor_readings
            WHERE metric = 'temperature' AND reading BETWEEN 0 AND 120 AND warehouse_id IS NOT NULL GROUP BY ALL
        )
        WHERE of_day IS NOT NULL GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL"""
    expected = query_duckdb(medium_dir, means_sql).to_pydict()
    result = profiles.daily_profile_clusters(spark, medium_dir)
    warehouse_ids, clusters, distances = map(
        np.array, zip(*sorted(collect_rows(result)), strict=True)
    )
    assert list(warehouse_ids) == expected["warehouse_id"] and set(clusters) == {
        0,
        1,
        2,
        3,
    }

    features = np.array(expected["means"]) - np.mean(
        expected["means"], axis=1, keepdims=True
    )
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) == clusters).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    shuffled = READINGS.read(spark, medium_dir).repartition(5)
    assert_same_predictions(
        result, profiles.cluster_profiles(profiles.build_daily_profiles(shuffled))
    )


def test_rare_profiles_form_singleton_clusters(spark):
    peak_hours = [0] * 60 + [1, 2, 3]
    rows = [
        (f"G{i}", "temperature", 70 + (hour == peak_hour), at(hours=hour))
        for i, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    result = profiles.cluster_profiles(
        profiles.build_daily_profiles(make_readings_df(spark, rows)), starts=1
    )
    assert sorted(
        size for _, size in collect_rows(result.groupBy("cluster_id").count())
    ) == [1, 1, 1, 60]


def simulate_reading(rng, hour):
    return 72 + 3 * math.sin(hour * math.pi / 12) + rng.gauss(0, 1)


def test_level_shift_detection_ignores_weather_and_failures(spark):
    rng = random.Random(5)
    disturbances = {
        "up": lambda day: 5 * (day >= 12),
        "down and back": lambda day: -6 * (10 <= day < 24),
        "day-long failure": lambda day: 15 * (20 <= day < 21),
        "nightly failures": lambda day: 12 * (day >= 15 and 0.2 <= day % 1 < 0.3),
        "failures for most of each day": lambda day: 10
        * (day >= 20 and 0.1 <= day % 1 < 0.7),
        "glitches": lambda day: 32_000 * (day >= 18 and rng.random() < 0.2),
        **{f"healthy {i}": lambda day: 0 for i in range(4)},
    }
    rows = [
        (
            name,
            "temperature",
            int(
                simulate_reading(rng, hour)
                + 6 * (hour >= 28 * 24)
                + offset_fn(hour / 24)
            ),
            at(hours=hour),
        )
        for name, offset_fn in disturbances.items()
        for hour in range(36 * 24)
    ]
    rows += [
        (None, "temperature", 70, at()),
        ("up", "temperature", None, at()),
        ("up", "humidity", 60, None),
    ]
    result = level_shifts.split_at_shifts(
        level_shifts.compute_daily_levels(make_readings_df(spark, rows))
    )
    shifts = collect_rows(
        result.where("segment_no > 1"), "warehouse_id", "first_date", "shift"
    )
    assert {
        (name, (day - at().date()).days): shift for name, day, shift in shifts
    } == pytest.approx(
        {("up", 12): 5, ("down and back", 10): -6, ("down and back", 24): 6}, abs=0.7
    )
    assert dict(
        collect_rows(result.groupBy("warehouse_id").sum("days"))
    ) == dict.fromkeys(disturbances, 36)


def test_level_shift_detection_handles_sparse_and_single_reading_series(spark):
    hours = range(0, 28 * 24, 4)
    rows = [
        ("sparse", "temperature", 70 + 10 * (hour >= 14 * 24), at(hours=hour))
        for hour in hours
    ]
    readings = make_readings_df(spark, [*rows, ("once", "temperature", 65, at())])
    segments = level_shifts.split_at_shifts(level_shifts.compute_daily_levels(readings))
    assert sorted(
        collect_rows(segments, "warehouse_id", "first_date", "days", "level")
    ) == [
        ("once", at().date(), 1, 65),
        ("sparse", at().date(), 14, 70),
        ("sparse", at(days=14).date(), 14, 80),
    ]


def test_injected_faults_rank_highest_with_correct_fault_type(spark):
    rng = random.Random(6)
    injected_faults = ["glitches", "flat", "dropouts", "clock", "site_disagreement"]
    names = injected_faults + [f"healthy {i}" for i in range(12)]
    rows = []
    for name in names:
        for hour in range(10 * 24):
            value = int(simulate_reading(rng, hour)) + 8 * (name == "site_disagreement")
            value = (
                -127
                if name == "glitches" and hour % 9 == 0
                else 70 if name == "flat" and hour > 150 else value
            )
            delay = 1 + hour / 4 * (name == "clock")
            if not (name == "dropouts" and 50 < hour < 130):
                rows.append(
                    (
                        len(rows),
                        name,
                        "temperature",
                        value,
                        at(-delay, hours=hour),
                        at(hours=hour),
                    )
                )
    rows += [
        (-1, None, "temperature", 70, at(), at()),
        (-2, "unregistered", "temperature", None, None, at()),
    ]
    registry = make_df(
        spark, "warehouses", [(name, "site", None) for name in [*names, "dead"]]
    )
    ranking = faults.rank_faults(
        faults.compute_fault_metrics(make_df(spark, "sensor_readings", rows), registry)
    )

    assert collect_rows(ranking, "place") == [
        (i + 1,) for i in range(2 * (len(names) + 1) + 1)
    ]
    actual = collect_rows(
        ranking.where("metric = 'temperature'"), "warehouse_id", "main_fault"
    )
    assert dict(actual[:6]) == {
        "dead": "dropouts",
        **{name: name for name in injected_faults},
    }
    assert {fault for _, fault in actual[6:]} == {None}


def test_all_sensors_are_ranked_by_evidence_and_clock_reset_is_not_a_dropout(spark):
    rng, rows = random.Random(7), []
    intervals = {
        "reset": 1,
        "unlisted reset": 1,
        "sparse reset": 4,
        "sparse": 4,
        "typo": 999,
    } | dict.fromkeys("abcd", 1)
    for name, interval in intervals.items():
        for hour in range(0, 10 * 24, interval):
            ingest_time = at(hours=hour)
            event_time = (
                ingest_time.replace(year=2000)
                if name.endswith("reset")
                else ingest_time
            )
            rows.append(
                (
                    len(rows),
                    name,
                    "temperature",
                    int(simulate_reading(rng, hour)),
                    event_time,
                    ingest_time,
                )
            )
    registry = make_df(
        spark,
        "warehouses",
        [(name, None, None) for name in intervals.keys() - {"unlisted reset", "typo"}],
    )
    ranking = faults.rank_faults(
        faults.compute_fault_metrics(make_df(spark, "sensor_readings", rows), registry)
    )
    actual = {
        row.warehouse_id: row
        for row in ranking.where("metric = 'temperature'").collect()
    }

    assert {name: row.main_fault for name, row in actual.items()} == {
        name: "clock" if name.endswith("reset") else None for name in intervals
    }
    assert {row.dropout_share for name, row in actual.items() if name != "typo"} == {0}
    assert actual["typo"].evidence < 0.01 and actual["unlisted reset"].evidence > 0.99

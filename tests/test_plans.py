"""Test the physical plan properties that determine whether a job scales."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from depotwatch.operators.as_of import as_of_join
from depotwatch.operators.overlap import explode_tile_pairs
from depotwatch.operators.skew import GROUP_ROWS_SETTING
from depotwatch.plans import (
    batches,
    excursions,
    fleet,
    pairs,
    sensor_health,
    series,
    sites,
)
from depotwatch.sources.tables import READINGS
from tests.support import collect_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ranking_limit_is_applied_before_shuffle(spark, small_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        fleet.worst_warehouses_daily(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        excursions.alert_episodes,
        excursions.status_changes,
        excursions.time_above_threshold,
        pairs.nearest_humidity_status,
        sensor_health.stuck_sensor_runs,
        series.rolling_anomalies,
        series.smoothed_readings,
    ],
    ids=lambda job: job.__name__,
)
def test_short_series_use_one_shuffle_and_no_joins(spark, small_dir, plan, job):
    plan_text = plan(job(spark, small_dir))
    assert len(re.findall(r"\) Exchange", plan_text)) == 1
    assert "Join" not in plan_text


def test_dense_warehouse_does_not_cause_join_explosion(spark):
    """All readings are within the pairing tolerance, so a job that materialized every pair would never finish."""
    per_metric = 100_000
    readings = spark.range(2 * per_metric).select(
        F.col("id").alias("reading_id"),
        F.lit("G1").alias("warehouse_id"),
        F.when(F.col("id") % 2 == 0, "temperature")
        .otherwise("humidity")
        .alias("metric"),
        F.lit(90).alias("reading"),
        F.timestamp_micros(F.col("id") * 10).alias("event_time"),
        F.timestamp_seconds(F.col("id") % 19).alias("ingest_time"),
    )
    assert collect_rows(pairs.count_daily_statuses(readings), "critical_pairs") == [
        (per_metric**2,)
    ]
    assert collect_rows(pairs.find_critical_episodes(readings), "critical_pairs") == [
        (per_metric**2,)
    ]
    assert collect_rows(pairs.compare_tolerances(readings, [0, 5])) == [
        (0, 0, 0, 0),
        (5, per_metric**2, per_metric, per_metric),
    ]
    assert collect_rows(pairs.measure_coverage(readings), "unpaired") == [(0,), (0,)]
    assert (
        pairs.match_nearest_humidity(readings)
        .filter("humidity_id = temperature_id - 1")
        .count()
        == per_metric - 1
    )
    assert collect_rows(batches.rebuild_batch_log(readings), F.sum("pairs")) == [
        (per_metric**2,)
    ]
    assert series.find_anomalies(readings).isEmpty()


def test_large_fully_connected_site_does_not_materialize_every_edge(spark):
    size = 5_000
    registry = spark.range(size).selectExpr(
        "string(id) AS warehouse_id", "'site' AS site_id", "id"
    )
    readings = registry.selectExpr(
        "*", "explode(array(0, 1, 2, 3 + id % 100, 200 + id div 100)) AS hour"
    ).selectExpr(
        "warehouse_id",
        "'temperature' AS metric",
        "90 AS reading",
        "timestamp(3600 * hour) AS event_time",
    )
    groups = sites.group_by_concurrent_overheating(readings, registry)
    assert collect_rows(groups.groupBy("group_id", "group_size", "links").count()) == [
        ("0", size, size - 1, size)
    ]


def test_tile_pairs_are_pruned_by_set_size_and_items(spark, split_groups):
    item_ranges = [
        range(4),
        range(100, 104),
        range(40),
        range(100, 140),
        range(100, 150),
    ]
    rows = [("site", set_id, 1, list(item_ranges[set_id // 3])) for set_id in range(15)]
    sets = spark.createDataFrame(
        rows, "scope STRING, id INT, weight INT, items ARRAY<INT>"
    )
    tile_pairs = set(
        collect_rows(explode_tile_pairs(sets, 3, Fraction(1, 5)), "tile", "other")
    )
    assert tile_pairs == {(tile, tile) for tile in range(5)} | {(3, 4), (4, 3)}


def test_masked_pairs_join_only_readings_near_a_missing_value(spark, medium_dir, plan):
    result = pairs.masked_alert_pairs(spark, medium_dir)
    assert "Broadcast" not in plan(result)
    assert (
        spark.read.parquet(*result.inputFiles()).count()
        < READINGS.read(spark, medium_dir).count() / 10
    )


def test_as_of_join_distributes_skewed_key_without_aqe_or_auto_broadcast(spark):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "16",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    session.conf.set(GROUP_ROWS_SETTING, "100")
    events = session.range(8_000).selectExpr(
        "'busy' AS key", "timestamp(id) AS event_time"
    )
    versions = session.sql(
        "SELECT 'busy' AS key, timestamp(0) AS valid_from, timestamp(NULL) AS valid_until"
    )
    per_partition = (
        as_of_join(events, versions, ["key"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("valid_from"))
    )
    sizes = [size for _, size in per_partition.collect()]
    assert sum(sizes) == 8_000 and max(sizes) < 8_000 / 3

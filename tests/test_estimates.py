"""Check that sketch-based estimates match exact results within their error bounds."""

import pytest

from depotwatch.plans import arrival, fleet, limits
from tests.support import query_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows_by_key(data_dir, sql, **dataframes):
    """Run ``sql`` in DuckDB and return the rows keyed by their first two columns."""
    rows = (
        tuple(row.values())
        for row in query_duckdb(data_dir, sql, **dataframes).to_pylist()
    )
    return {row[:2]: row[2:] for row in rows}


def assert_quantiles(result_df, values_by_key, error):
    actual = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert actual.keys() == values_by_key.keys()
    for key, (count, *estimates) in actual.items():
        (values,) = values_by_key[key]
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + error) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - error) * count
            )


def test_reading_quantiles(spark, data_dir):
    reference_sql = """
        SELECT warehouse_id, metric, list(reading) FROM sensor_readings
        WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL GROUP BY ALL"""
    assert_quantiles(
        limits.approx_reading_quantiles(spark, data_dir),
        query_rows_by_key(data_dir, reference_sql),
        error=0.005,
    )


def test_alerting_warehouses(spark, data_dir):
    reference_sql = """
        SELECT metric, event_date, count(*) OVER one_day, count(DISTINCT warehouse_id) OVER one_day,
            count(DISTINCT warehouse_id) OVER (PARTITION BY metric ORDER BY event_date RANGE 6 PRECEDING)
        FROM (SELECT *, event_time::DATE AS event_date FROM sensor_readings)
        WHERE reading > if(metric = 'temperature', 80, 70) AND warehouse_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW one_day AS (PARTITION BY metric, event_date)"""
    expected = query_rows_by_key(data_dir, reference_sql)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(fleet.approx_alerting_warehouses(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (alert_count, *warehouse_counts) in expected.items():
        assert actual[key][0] == alert_count
        assert actual[key][1:] == pytest.approx(warehouse_counts, rel=0.05)


def test_alerting_warehouses_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "string(id) AS warehouse_id",
        "'humidity' AS metric",
        "99 AS reading",
        "timestamp(id % 2 * 86400) AS event_time",
    )
    sketches_df = fleet.sketch_alerting_warehouses(readings_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_rows(sketches_df, "sketch")
    )
    second_day = max(collect_rows(fleet.estimate_alerting_warehouses(sketches_df)))
    assert second_day[2:] == pytest.approx((150_000, 150_000, 300_000), rel=0.05)


def test_heavy_senders(spark, data_dir):
    reference_sql = """
        SELECT ingest_time::DATE AS arrival_date, warehouse_id, count(*) AS sent,
            sum(sent) OVER (PARTITION BY arrival_date)::BIGINT AS day_rows
        FROM sensor_readings WHERE warehouse_id IS NOT NULL GROUP BY 1, 2 QUALIFY 40 * sent >= day_rows"""
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(arrival.approx_heavy_senders(spark, data_dir))
    }
    assert actual and actual == query_rows_by_key(data_dir, reference_sql)

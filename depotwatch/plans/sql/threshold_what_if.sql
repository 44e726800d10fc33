SELECT
    metric, threshold,
    count(*) FILTER (reading > threshold) AS alerts,
    count(DISTINCT warehouse_id) FILTER (reading > threshold) AS alerting_warehouses,
    count(*) FILTER (reading > threshold) / nullif(count(reading), 0) AS alert_share
FROM (
    SELECT metric, unnest(generate_series(lowest, highest))::INTEGER AS threshold
    FROM (VALUES ('temperature', 70, 90), ('humidity', 60, 80)) candidates (metric, lowest, highest)
)
LEFT JOIN sensor_readings USING (metric)
GROUP BY ALL

WITH site_hours AS (
    SELECT
        site_id, metric, hour_start, count(DISTINCT warehouse_id) FILTER (is_high) AS affected,
        count(*) FILTER (is_high) AS alerts, max(reading) AS peak
    FROM history_readings
    JOIN warehouses USING (warehouse_id)
    WHERE is_complete AND reading BETWEEN 0 AND 120 AND site_id IS NOT NULL
    GROUP BY ALL
    HAVING affected >= 2 AND 2 * affected >= count(DISTINCT warehouse_id)
)
SELECT
    site_id, metric, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    sum(alerts)::BIGINT AS alerts, max(affected) AS peak_warehouses, max(peak) AS peak_reading
FROM (
    SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY site_id, metric ORDER BY hour_start) AS run
    FROM site_hours
)
GROUP BY site_id, metric, run

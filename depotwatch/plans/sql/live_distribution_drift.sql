WITH both_sides AS (
    SELECT warehouse_id, metric, reading, event_time, false AS is_live FROM sensor_readings
    UNION ALL
    SELECT warehouse_id, metric, reading, event_time, true FROM topic_readings
),
shares AS (
    SELECT
        *,
        count_if(is_live) OVER up_to / count_if(is_live) OVER sensor AS live_share,
        count_if(NOT is_live) OVER up_to / count_if(NOT is_live) OVER sensor AS stored_share
    FROM both_sides
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND reading BETWEEN 0 AND 120
    WINDOW sensor AS (PARTITION BY warehouse_id, metric), up_to AS (PARTITION BY warehouse_id, metric ORDER BY reading)
)
SELECT
    warehouse_id, metric,
    count(*) FILTER (NOT is_live) AS stored_readings,
    count(*) FILTER (is_live) AS live_readings,
    avg(reading) FILTER (is_live) - avg(reading) FILTER (NOT is_live) AS mean_shift,
    max(abs(live_share - stored_share)) AS distance
FROM shares
GROUP BY ALL
HAVING least(stored_readings, live_readings) >= 30

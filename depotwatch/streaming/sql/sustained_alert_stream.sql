SELECT
    warehouse_id, metric,
    date_trunc('minute', event_time) + to_seconds(second(event_time) // 20 * 20 - seconds_back) AS window_start,
    count(*) AS readings, count(*) FILTER (is_high) AS alerts, max(reading) AS peak
FROM (SELECT *, unnest([0, 20, 40]) AS seconds_back FROM topic_readings)
WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING readings >= 5 AND 5 * alerts >= 4 * readings

SELECT
    warehouse_id, metric, date_trunc('minute', event_time) AS minute_start,
    count(*) AS readings, count(*) FILTER (is_high) AS alerts,
    min(reading) AS lowest, max(reading) AS highest, avg(reading) AS mean_reading
FROM topic_readings
WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL

SELECT
    warehouse_id, metric, hour_start,
    count(*) AS readings, count(*) FILTER (is_high) AS alerts,
    min(reading) AS lowest, max(reading) AS highest, avg(reading) AS mean_reading
FROM (SELECT DISTINCT ON (reading_id) * FROM history_readings)
WHERE is_complete
GROUP BY ALL

WITH critical AS (
    SELECT
        *,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY warehouse_id ORDER BY event_time) AS pause
    FROM history_pairs
    WHERE state = 'critical'
)
SELECT
    warehouse_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS critical_pairs,
    max(temperature) AS peak_temperature, max(humidity) AS peak_humidity
FROM (
    SELECT *, count(*) FILTER (pause > 5400000000) OVER (PARTITION BY warehouse_id ORDER BY event_time) AS episode
    FROM critical
)
GROUP BY warehouse_id, episode

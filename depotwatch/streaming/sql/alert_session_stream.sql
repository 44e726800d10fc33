WITH alerts AS (
    SELECT
        *,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY warehouse_id ORDER BY event_time) AS pause
    FROM topic_readings
    WHERE is_high AND warehouse_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    warehouse_id, min(event_time) AS started_at, max(event_time) AS last_alert_at,
    count(*) FILTER (metric = 'temperature') AS temperature_alerts,
    count(*) FILTER (metric = 'humidity') AS humidity_alerts
FROM (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY warehouse_id ORDER BY event_time) AS incident
    FROM alerts
)
GROUP BY warehouse_id, incident

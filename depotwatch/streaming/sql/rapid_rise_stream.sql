SELECT
    warehouse_id, metric, event_time, reading,
    reading - lag(reading) OVER series AS rise, lag(event_time) OVER series AS since
FROM (
    SELECT warehouse_id, metric, event_time, max(reading) AS reading
    FROM topic_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND reading BETWEEN 0 AND 120
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
QUALIFY rise >= 4 AND epoch_us(event_time) - epoch_us(since) <= 60000000

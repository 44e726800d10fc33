-- The readings that can pair, with how far the slower topic had come before their slot.
SELECT
    *,
    CASE WHEN temperature_time IS NOT NULL AND humidity_time IS NOT NULL
        THEN date_trunc('millisecond', least(temperature_time, humidity_time)) END AS frontier
FROM (
    SELECT
        *,
        max(event_time) FILTER (metric = 'temperature') OVER earlier AS temperature_time,
        max(event_time) FILTER (metric = 'humidity') OVER earlier AS humidity_time
    FROM topic_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)

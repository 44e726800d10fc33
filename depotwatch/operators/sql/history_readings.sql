-- The history with each reading's default limit, day and hour.
SELECT
    *,
    CASE metric WHEN 'temperature' THEN 80 WHEN 'humidity' THEN 70 END AS threshold,
    coalesce(reading > threshold, false) AS is_high,
    warehouse_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL AS is_complete,
    event_time::DATE AS event_date,
    date_trunc('hour', event_time) AS hour_start
FROM sensor_readings

WITH stop AS (
    SELECT
        TIMESTAMPTZ '2025-03-17 00:00:00+00' AS stopped_at,
        if(count(newest) = 2, date_trunc('millisecond', min(newest)) - INTERVAL 20 SECOND, '-infinity') AS watermark
    FROM (
        SELECT max(event_time) AS newest
        FROM topic_readings
        WHERE warehouse_id IS NOT NULL AND ingest_time < TIMESTAMPTZ '2025-03-17 00:00:00+00'
        GROUP BY metric
    )
)
SELECT 'status_report' AS output_name, warehouse_id, temperature, humidity, event_time
FROM topic_pairs
JOIN stop
    ON (temperature_arrival < stopped_at OR temperature_time > watermark)
    AND (humidity_arrival < stopped_at OR humidity_time > watermark)
UNION ALL
SELECT
    metric || '_alerts', warehouse_id,
    if(metric = 'temperature', reading, NULL), if(metric = 'humidity', reading, NULL), event_time
FROM topic_readings
WHERE is_high

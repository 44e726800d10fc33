WITH pauses AS (
    SELECT
        warehouse_id, metric, event_time AS last_seen,
        lead(event_time) OVER (PARTITION BY warehouse_id, metric ORDER BY event_time) AS resumed_at,
        (epoch_us(date_trunc('minute', resumed_at)) - epoch_us(date_trunc('minute', last_seen))) // 60000000 AS minutes
    FROM sensor_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY minutes > 0
), resets AS (
    SELECT warehouse_id, metric, date_trunc('minute', unnest([event_time, ingest_time])) AS minute
    FROM sensor_readings
    WHERE abs(epoch_us(ingest_time) - epoch_us(event_time)) > 365 * 86400000000
)
SELECT
    *, median(minutes) OVER (PARTITION BY warehouse_id, metric) AS usual_minutes,
    EXISTS (
        FROM resets r
        WHERE r.warehouse_id = p.warehouse_id AND r.metric = p.metric
            AND r.minute BETWEEN date_trunc('minute', last_seen) AND resumed_at
    ) AS clock_reset
FROM pauses p
QUALIFY minutes >= 30 AND minutes > 4 * usual_minutes

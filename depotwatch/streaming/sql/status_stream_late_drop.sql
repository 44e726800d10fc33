WITH deliveries AS (
    SELECT
        date_trunc('week', ingest_time) AS delivery,
        max(max(event_time) FILTER (metric = 'temperature')) OVER earlier AS temperature_newest,
        max(max(event_time) FILTER (metric = 'humidity')) OVER earlier AS humidity_newest
    FROM topic_readings
    WHERE warehouse_id IS NOT NULL
    GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
watermarks AS (
    SELECT
        delivery,
        CASE
            WHEN temperature_newest IS NULL OR humidity_newest IS NULL THEN '-infinity'
            ELSE date_trunc('millisecond', least(temperature_newest, humidity_newest)) - INTERVAL 20 SECOND
        END AS watermark
    FROM deliveries
)
SELECT warehouse_id, temperature, humidity, temperature_time, humidity_time
FROM topic_pairs
JOIN watermarks t ON t.delivery = date_trunc('week', temperature_arrival) AND temperature_time > t.watermark
JOIN watermarks h ON h.delivery = date_trunc('week', humidity_arrival) AND humidity_time > h.watermark

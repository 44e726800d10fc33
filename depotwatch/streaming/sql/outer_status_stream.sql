WITH located AS (FROM topic_readings WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL)
SELECT
    coalesce(t.warehouse_id, h.warehouse_id) AS warehouse_id,
    t.reading AS temperature, t.event_time AS temperature_time, h.reading AS humidity, h.event_time AS humidity_time,
    CASE
        WHEN h.event_time IS NULL THEN 'no_humidity'
        WHEN t.event_time IS NULL THEN 'no_temperature'
        WHEN t.reading IS NULL OR h.reading IS NULL THEN 'unknown'
        WHEN t.is_high THEN if(h.is_high, 'critical', 'hot')
        ELSE if(h.is_high, 'humid', 'safe')
    END AS state
FROM (FROM located WHERE metric = 'temperature') t
FULL JOIN (FROM located WHERE metric = 'humidity') h
    ON t.warehouse_id = h.warehouse_id
    AND epoch_us(t.event_time) BETWEEN epoch_us(h.event_time) - 10000000 AND epoch_us(h.event_time) + 10000000

SELECT
    t.reading_id AS temperature_id, t.warehouse_id, t.event_time, t.reading AS temperature,
    h.reading_id AS humidity_id, h.reading AS humidity,
    CASE
        WHEN h.reading IS NULL THEN 'unknown'
        WHEN t.is_high THEN if(h.is_high, 'critical', 'hot')
        ELSE if(h.is_high, 'humid', 'safe')
    END AS state
FROM (FROM history_readings WHERE is_complete AND metric = 'temperature') t
LEFT JOIN (FROM history_readings WHERE is_complete AND metric = 'humidity') h
    ON t.warehouse_id = h.warehouse_id
    AND epoch_us(t.event_time) BETWEEN epoch_us(h.event_time) - 10000000 AND epoch_us(h.event_time) + 10000000
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.reading_id ORDER BY abs(epoch_us(t.event_time) - epoch_us(h.event_time)), h.event_time, h.reading_id
)

SELECT
    lot_id, count(reading) AS readings,
    count(*) FILTER (is_high AND metric = 'temperature') AS temperature_alerts,
    count(*) FILTER (is_high AND metric = 'humidity') AS humidity_alerts,
    max(reading) FILTER (metric = 'temperature') AS peak_temperature,
    max(reading) FILTER (metric = 'humidity') AS peak_humidity
FROM stored_lots lot
LEFT JOIN history_readings r
    ON r.warehouse_id = lot.warehouse_id
    AND event_time >= stored_from AND event_time < coalesce(stored_until, 'infinity')
GROUP BY ALL

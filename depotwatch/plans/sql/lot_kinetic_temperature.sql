SELECT
    lot_id, count(*) AS readings, avg(reading) AS mean_temperature,
    -10000 / ln(avg(exp(-10000 / (reading + 273.15::DOUBLE)))) - 273.15 AS kinetic_temperature
FROM stored_lots lot
JOIN sensor_readings r
    ON r.warehouse_id = lot.warehouse_id
    AND event_time >= stored_from AND event_time < coalesce(stored_until, 'infinity')
WHERE metric = 'temperature' AND reading BETWEEN 0 AND 120
GROUP BY ALL

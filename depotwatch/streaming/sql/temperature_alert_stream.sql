SELECT
    warehouse_id, reading AS temperature, event_time,
    format(E'[Peringatan Suhu Tinggi]\nGudang {}: Suhu {}°C', coalesce(warehouse_id, 'None'), reading) AS message
FROM topic_readings
WHERE metric = 'temperature' AND is_high

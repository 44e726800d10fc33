SELECT
    event_date, reading_id, warehouse_id, metric, reading, event_time,
    format(
        CASE metric
            WHEN 'temperature' THEN E'[Peringatan Suhu Tinggi]\nGudang {}: Suhu {}°C'
            WHEN 'humidity' THEN E'[Peringatan Kelembaban Tinggi]\nGudang {}: Kelembaban {}%'
        END,
        coalesce(warehouse_id, 'None'), reading
    ) AS message
FROM history_readings
WHERE is_high

-- Every pair in the history.
SELECT
    t.warehouse_id, t.reading_id AS temperature_id, h.reading_id AS humidity_id,
    t.reading AS temperature, h.reading AS humidity,
    greatest(t.event_time, h.event_time) AS event_time,
    CASE
        WHEN t.reading IS NULL OR h.reading IS NULL OR NOT (t.is_high OR h.is_high) THEN 'safe'
        WHEN t.is_high AND h.is_high THEN 'critical'
        WHEN t.is_high THEN 'hot'
        ELSE 'humid'
    END AS state,
    CASE state
        WHEN 'critical' THEN 'Bahaya tinggi! Barang berisiko rusak'
        WHEN 'hot' THEN 'Suhu tinggi, kelembaban normal'
        WHEN 'humid' THEN 'Kelembaban tinggi, suhu aman'
        WHEN 'safe' THEN 'Aman'
    END AS status,
    if(state = 'critical', '[PERINGATAN KRITIS]', '[INFO GABUNGAN]') AS header
FROM history_readings t
JOIN history_readings h
    ON t.warehouse_id = h.warehouse_id AND abs(epoch_us(t.event_time) - epoch_us(h.event_time)) <= 10000000
WHERE t.metric = 'temperature' AND h.metric = 'humidity'

-- Every pair in the topics.
SELECT
    t.warehouse_id, t.reading AS temperature, h.reading AS humidity,
    t.event_time AS temperature_time, h.event_time AS humidity_time,
    t.ingest_time AS temperature_arrival, h.ingest_time AS humidity_arrival,
    greatest(t.event_time, h.event_time) AS event_time,
    greatest(t.slot, h.slot) AS slot,
    t.is_high AND h.is_high AS is_critical,
    CASE
        WHEN t.reading IS NULL OR h.reading IS NULL OR NOT (t.is_high OR h.is_high) THEN 'Aman'
        WHEN is_critical THEN 'Bahaya tinggi! Barang berisiko rusak'
        WHEN t.is_high THEN 'Suhu tinggi, kelembaban normal'
        ELSE 'Kelembaban tinggi, suhu aman'
    END AS status,
    if(is_critical, '[PERINGATAN KRITIS]', '[INFO GABUNGAN]') AS header
FROM topic_readings t
JOIN topic_readings h
    ON t.warehouse_id = h.warehouse_id AND abs(epoch_us(t.event_time) - epoch_us(h.event_time)) <= 10000000
WHERE t.metric = 'temperature' AND h.metric = 'humidity'

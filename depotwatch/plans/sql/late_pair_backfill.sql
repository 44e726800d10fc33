WITH judged AS (
    SELECT *, coalesce(epoch_us(event_time) <= epoch_us(frontier) - 20000000, false) AS is_late FROM topic_frontiers
)
SELECT
    t.warehouse_id, t.reading AS temperature, h.reading AS humidity,
    greatest(t.event_time, h.event_time) AS event_time,
    CASE
        WHEN t.reading IS NULL OR h.reading IS NULL OR NOT (t.is_high OR h.is_high) THEN 'Aman'
        WHEN t.is_high AND h.is_high THEN 'Bahaya tinggi! Barang berisiko rusak'
        WHEN t.is_high THEN 'Suhu tinggi, kelembaban normal'
        ELSE 'Kelembaban tinggi, suhu aman'
    END AS status,
    if(t.is_high AND h.is_high, '[PERINGATAN KRITIS]', '[INFO GABUNGAN]') AS header,
    t.is_late AS temperature_late, h.is_late AS humidity_late
FROM judged t
JOIN judged h
    ON t.warehouse_id = h.warehouse_id AND abs(epoch_us(t.event_time) - epoch_us(h.event_time)) <= 10000000
WHERE t.metric = 'temperature' AND h.metric = 'humidity' AND (t.is_late OR h.is_late)

SELECT
    event_time::DATE AS event_date, warehouse_id, temperature_id, humidity_id, temperature, humidity, event_time,
    status, header
FROM history_pairs

SELECT
    warehouse_id, temperature, humidity, event_time,
    CASE WHEN temperature > 80 THEN 'hidden_heat' WHEN humidity > 70 THEN 'hidden_damp' ELSE 'unknown' END AS finding
FROM history_pairs
WHERE temperature IS NULL OR humidity IS NULL

SELECT
    warehouse_id,
    count(*) FILTER (kind = 'temperature') AS temperature_alerts,
    count(*) FILTER (kind = 'humidity') AS humidity_alerts,
    count(*) FILTER (kind = 'pair') AS pairs,
    count(*) FILTER (state = 'critical') AS critical_pairs
FROM (
    SELECT warehouse_id, 'pair' AS kind, state FROM history_pairs
    UNION ALL
    SELECT warehouse_id, metric, NULL FROM history_readings WHERE is_high
)
GROUP BY ALL

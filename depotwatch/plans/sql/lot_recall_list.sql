SELECT
    lot_id, l.warehouse_id, goods_type, count(*) AS critical_pairs,
    min(event_time) AS first_critical_at, max(event_time) AS last_critical_at
FROM stored_lots l
JOIN history_pairs p
    ON p.warehouse_id = l.warehouse_id AND event_time >= stored_from AND coalesce(event_time < stored_until, true)
WHERE state = 'critical'
GROUP BY ALL

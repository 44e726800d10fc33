SELECT
    reading_id, r.warehouse_id, r.metric, reading, event_time, change_id,
    coalesce(max_allowed, threshold) AS applied_limit
FROM (SELECT *, row_number() OVER () AS row_no FROM history_readings WHERE threshold IS NOT NULL) r
LEFT JOIN limit_changes c ON c.warehouse_id = r.warehouse_id AND c.metric = r.metric AND valid_from <= event_time
QUALIFY 1 = row_number() OVER (PARTITION BY row_no ORDER BY valid_from DESC, entered_at DESC, change_id DESC)
    AND reading > applied_limit

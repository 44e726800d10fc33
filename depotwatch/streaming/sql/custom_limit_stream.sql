SELECT
    r.metric, msg_partition, msg_offset, r.warehouse_id, reading, event_time, change_id,
    coalesce(max_allowed, threshold) AS applied_limit
FROM topic_readings r
LEFT JOIN limit_changes c ON c.warehouse_id = r.warehouse_id AND c.metric = r.metric AND valid_from <= event_time
QUALIFY reading > applied_limit AND 1 = row_number() OVER (
    PARTITION BY r.metric, msg_partition, msg_offset ORDER BY valid_from DESC, entered_at DESC, change_id DESC
)

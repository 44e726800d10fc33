WITH alarms AS (
    SELECT
        *,
        CASE WHEN reading > threshold THEN true WHEN reading <= threshold - 3 THEN false END AS sets,
        coalesce(last_value(sets IGNORE NULLS) OVER in_order, false) AS is_on
    FROM topic_points
    WINDOW in_order AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
)
SELECT warehouse_id, metric, event_time, reading, if(is_on, 'raised', 'cleared') AS transition
FROM alarms
QUALIFY is_on <> lag(is_on, 1, false) OVER (PARTITION BY warehouse_id, metric ORDER BY event_time)

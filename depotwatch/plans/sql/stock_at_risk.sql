WITH numbered AS (
    SELECT *, count_if(NOT is_high) OVER (PARTITION BY warehouse_id, metric ORDER BY event_time) AS run
    FROM history_points
),
episodes AS (
    SELECT warehouse_id, metric, min(event_time) AS started_at, max(event_time) AS last_high_at, max(reading) AS peak
    FROM numbered
    WHERE is_high
    GROUP BY warehouse_id, metric, run
)
SELECT e.*, count(*) AS lots
FROM episodes e
JOIN stored_lots USING (warehouse_id)
WHERE stored_from <= last_high_at AND coalesce(stored_until > greatest(stored_from, started_at), true)
GROUP BY ALL

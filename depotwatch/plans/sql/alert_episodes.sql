SELECT
    warehouse_id, metric, min(event_time) AS started_at, max(event_time) AS last_high_at,
    last(next_time ORDER BY event_time) AS recovered_at, count(*) AS points, max(reading) AS peak
FROM (
    SELECT *, count(*) FILTER (NOT is_high) OVER in_order AS run, lead(event_time) OVER in_order AS next_time
    FROM history_points
    WINDOW in_order AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
)
WHERE is_high
GROUP BY warehouse_id, metric, run

SELECT warehouse_id, metric, min(event_time) AS started_at, max(event_time) AS ended_at, reading, count(*) AS points
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY warehouse_id, metric ORDER BY event_time)
            - row_number() OVER (PARTITION BY warehouse_id, metric, reading ORDER BY event_time) AS run
    FROM history_points
)
GROUP BY warehouse_id, metric, reading, run
HAVING points >= 8 AND ended_at >= started_at + INTERVAL 8 HOUR

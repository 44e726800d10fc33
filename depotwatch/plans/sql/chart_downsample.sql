SELECT warehouse_id, metric, event_time, reading, count(*) OVER one_day AS day_points
FROM history_points
WINDOW one_day AS (PARTITION BY warehouse_id, metric, event_time::DATE)
QUALIFY 1 IN (
    row_number() OVER (one_day ORDER BY event_time),
    row_number() OVER (one_day ORDER BY event_time DESC),
    row_number() OVER (one_day ORDER BY reading, event_time),
    row_number() OVER (one_day ORDER BY reading DESC, event_time)
)

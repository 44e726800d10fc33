WITH steps AS (
    SELECT
        warehouse_id, metric, event_time, plausible,
        lead(event_time) OVER in_order AS next_time,
        (lead(epoch_us(event_time)) OVER in_order - epoch_us(event_time)) / 1e6 AS gap_seconds,
        lead(plausible) OVER in_order - plausible AS rise
    FROM history_points
    WHERE plausible IS NOT NULL
    WINDOW in_order AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
)
SELECT
    warehouse_id, metric, grid_time,
    plausible + rise * (epoch_us(grid_time) - epoch_us(event_time)) / 1e6 / gap_seconds AS estimate, gap_seconds
FROM (SELECT *, date_trunc('hour', event_time) + to_hours(unnest([1, 2, 3, 4, 5, 6])) AS grid_time FROM steps)
WHERE gap_seconds <= 6 * 3600 AND grid_time < next_time
UNION ALL
SELECT warehouse_id, metric, event_time, plausible, 0 FROM steps WHERE event_time = date_trunc('hour', event_time)

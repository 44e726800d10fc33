WITH means AS (
    SELECT warehouse_id, metric, hour_start, avg(reading) AS mean
    FROM history_readings
    WHERE is_complete AND reading BETWEEN 0 AND 120
    GROUP BY ALL
)
SELECT
    t.warehouse_id, lag_hours, count(*) AS hours_matched,
    CASE WHEN count(DISTINCT t.mean) > 1 AND count(DISTINCT h.mean) > 1 THEN corr(t.mean, h.mean) END AS correlation
FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_hours FROM means WHERE metric = 'temperature') t
JOIN means h
    ON h.metric = 'humidity' AND h.warehouse_id = t.warehouse_id AND h.hour_start = t.hour_start + to_hours(lag_hours)
GROUP BY ALL
HAVING hours_matched >= 24

WITH decisive AS (
    SELECT *, lag(is_high, 1, false) OVER (PARTITION BY warehouse_id, metric, margin ORDER BY event_time) AS was_on
    FROM (SELECT *, unnest([0, 1, 2, 3, 5, 8]) AS margin FROM history_points)
    WHERE is_high OR reading <= if(metric = 'temperature', 80, 70) - margin
)
SELECT metric, margin, count(*) AS high_points, count(*) FILTER (NOT was_on) AS alarms
FROM decisive
WHERE is_high
GROUP BY ALL

SELECT
    metric, allowance_seconds,
    count(event_time) AS readings,
    count(*) FILTER (event_time <= frontier - to_seconds(allowance_seconds)) AS dropped,
    count(*) FILTER (event_time <= frontier - to_seconds(allowance_seconds) AND is_high) AS dropped_high
FROM (
    SELECT metric, unnest([0, 5, 20, 60, 300, 3600]) AS allowance_seconds
    FROM (VALUES ('temperature'), ('humidity')) metrics (metric)
)
LEFT JOIN topic_frontiers USING (metric)
GROUP BY ALL

WITH RECURSIVE high AS (SELECT *, epoch_us(event_time) AS instant FROM topic_points WHERE reading > threshold),
notified AS (
    SELECT warehouse_id, metric, min(instant) AS instant FROM high GROUP BY ALL
    UNION ALL
    SELECT warehouse_id, metric, min(later.instant)
    FROM notified
    JOIN high later USING (warehouse_id, metric)
    WHERE later.instant >= notified.instant + 60000000
    GROUP BY ALL
)
SELECT
    warehouse_id, metric, min(event_time) AS notified_at, arg_min(reading, event_time) AS reading,
    count(*) - 1 AS suppressed
FROM notified
JOIN high USING (warehouse_id, metric)
WHERE high.instant >= notified.instant AND high.instant < notified.instant + 60000000
GROUP BY warehouse_id, metric, notified.instant

SELECT
    warehouse_id, metric, count(*) AS measurements,
    sum(stored - versions)::BIGINT AS reloaded, sum(versions - 1)::BIGINT AS resent,
    count(*) FILTER (different_values > 1) AS conflicting, count(*) FILTER (different_outcomes > 1) AS disputed
FROM (
    SELECT
        warehouse_id, metric, event_time, count(*) AS stored, count(DISTINCT reading_id) AS versions,
        count(DISTINCT reading) AS different_values, count(DISTINCT reading > threshold) AS different_outcomes
    FROM history_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

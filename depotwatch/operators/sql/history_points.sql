-- The highest value per sensor and instant in the history, and the highest plausible one.
SELECT
    warehouse_id, metric, event_time,
    max(r.reading) AS reading,
    max(r.reading) FILTER (r.reading BETWEEN 0 AND 120) AS plausible,
    bool_or(r.is_high) AS is_high
FROM history_readings r
WHERE is_complete
GROUP BY ALL

-- The highest value per sensor and instant in the topics.
SELECT warehouse_id, metric, threshold, event_time, max(reading) AS reading
FROM topic_readings
WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL

SELECT
    warehouse_id, metric, event_time AS last_seen,
    lead(event_time) OVER (PARTITION BY warehouse_id, metric ORDER BY event_time) AS resumed_at
FROM (SELECT DISTINCT warehouse_id, metric, event_time FROM topic_readings)
WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY epoch_us(coalesce(resumed_at, (SELECT max(ingest_time) FROM topic_readings))) - epoch_us(last_seen) > 60000000

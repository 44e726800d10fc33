SELECT
    reading_id, warehouse_id, metric, reading, event_time, ingest_time,
    CASE
        WHEN ingest_time >= TIMESTAMPTZ '2025-02-17 00:00:00+00' THEN 'recent'
        WHEN EXISTS (
            FROM stored_lots l
            WHERE l.warehouse_id = r.warehouse_id AND r.event_time >= l.stored_from
                AND (l.stored_until IS NULL OR (l.damaged = 1 AND r.event_time < l.stored_until))
        ) THEN 'held'
        ELSE 'archived'
    END AS tier
FROM sensor_readings r

SELECT reading_id, warehouse_id, metric, reading, event_time, ingest_time, count(*) OVER measurement AS versions
FROM sensor_readings
WINDOW measurement AS (
    PARTITION BY warehouse_id, metric, event_time, if(warehouse_id IS NULL OR event_time IS NULL, reading_id, NULL)
)
QUALIFY 1 = row_number() OVER (measurement ORDER BY reading IS NULL, ingest_time DESC, reading_id DESC)

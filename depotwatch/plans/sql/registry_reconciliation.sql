SELECT
    warehouse_id,
    count(*) FILTER (metric = 'temperature') AS temperature_messages,
    count(*) FILTER (metric = 'humidity') AS humidity_messages,
    max(ingest_time) AS last_heard,
    CASE
        WHEN count(warehouses.warehouse_id) = 0 THEN 'unregistered'
        ELSE ['silent', 'one_sensor', 'ok'][count(DISTINCT metric) + 1]
    END AS finding
FROM (FROM topic_readings WHERE warehouse_id IS NOT NULL)
FULL JOIN warehouses USING (warehouse_id)
GROUP BY warehouse_id

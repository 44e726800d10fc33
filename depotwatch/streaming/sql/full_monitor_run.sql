SELECT 'status_report' AS output_name, warehouse_id, temperature, humidity, event_time, status FROM topic_pairs
UNION ALL
SELECT
    metric || '_alerts', warehouse_id,
    if(metric = 'temperature', reading, NULL), if(metric = 'humidity', reading, NULL), event_time, NULL
FROM topic_readings
WHERE is_high

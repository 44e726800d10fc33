WITH baselines AS (
    SELECT warehouse_id, metric, hour(event_time) AS of_day, median(reading::DOUBLE) AS baseline
    FROM history_readings
    WHERE is_complete
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT metric, msg_partition, msg_offset, warehouse_id, event_time, reading, baseline
FROM (SELECT *, hour(event_time) AS of_day FROM topic_readings)
JOIN baselines USING (warehouse_id, metric, of_day)
WHERE abs(reading - baseline) > 5

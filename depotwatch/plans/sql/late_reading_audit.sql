SELECT
    metric, msg_partition, msg_offset, warehouse_id, event_time, frontier - INTERVAL 20 SECOND AS watermark, is_high
FROM topic_frontiers
WHERE event_time <= watermark

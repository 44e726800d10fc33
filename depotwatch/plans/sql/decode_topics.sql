SELECT metric, msg_partition, msg_offset, warehouse_id, reading, event_time, ingest_time FROM topic_readings

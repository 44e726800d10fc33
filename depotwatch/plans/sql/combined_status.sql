SELECT warehouse_id, temperature, humidity, event_time, status, header FROM topic_pairs

-- Every message as a reading, with the 5-second slot in which it arrived.
SELECT
    metric, msg_partition, msg_offset,
    json_extract_string(body, '$.gudang_id') AS warehouse_id,
    CASE WHEN json_type(body, '$.' || value_field) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(body, '$.' || value_field) AS INTEGER) END AS reading,
    CASE WHEN unix_seconds >= -62135596800 AND unix_seconds < 253402300800
        THEN make_timestamptz(trunc(unix_seconds * 1e6)::BIGINT) END AS event_time,
    msg_timestamp AS ingest_time,
    threshold,
    coalesce(reading > threshold, false) AS is_high,
    epoch_us(msg_timestamp) // 5000000 AS slot
FROM (
    SELECT
        *,
        CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(json_extract_string(body, '$.timestamp') AS DOUBLE) END AS unix_seconds
    FROM topic_messages
)

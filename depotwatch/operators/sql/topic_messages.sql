-- Both topics. body is null unless the message is a JSON object.
SELECT
    metric, value_field, threshold, msg_partition, msg_offset, msg_timestamp,
    coalesce(octet_length(msg_value), 0) AS size,
    try_cast(decode(msg_value, 'replace') AS JSON) AS parsed,
    CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
FROM (
    SELECT 'temperature' AS metric, 'suhu' AS value_field, 80 AS threshold, * FROM temperature_topic
    UNION ALL
    SELECT 'humidity', 'kelembaban', 70, * FROM humidity_topic
)

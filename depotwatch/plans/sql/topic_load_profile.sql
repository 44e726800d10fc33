SELECT
    metric, arrival_date, count(*) AS messages, sum(size)::BIGINT AS bytes,
    max(batch_messages) AS peak_batch_messages, max(batch_bytes)::BIGINT AS peak_batch_bytes,
    count(DISTINCT msg_partition) AS partitions, max(partition_messages) / count(*) AS fullest_partition_share
FROM (
    SELECT
        metric, msg_partition, msg_timestamp::DATE AS arrival_date, size,
        count(*) OVER batch AS batch_messages,
        sum(size) OVER batch AS batch_bytes,
        count(*) OVER (PARTITION BY metric, msg_timestamp::DATE, msg_partition) AS partition_messages
    FROM topic_messages
    WINDOW batch AS (PARTITION BY metric, epoch_us(msg_timestamp) // 5000000)
)
GROUP BY ALL

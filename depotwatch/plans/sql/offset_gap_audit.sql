SELECT
    metric, msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
    lag(msg_timestamp) OVER in_order AS before_time,
    msg_timestamp AS after_time
FROM topic_messages
WINDOW in_order AS (PARTITION BY metric, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0

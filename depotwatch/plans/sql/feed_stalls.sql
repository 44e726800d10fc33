WITH pauses AS (
    SELECT
        metric, msg_timestamp AS last_message_at,
        lead(msg_timestamp) OVER (PARTITION BY metric ORDER BY msg_timestamp) AS resumed_at
    FROM (SELECT DISTINCT metric, msg_timestamp FROM topic_messages)
),
other_topic AS (SELECT if(metric = 'humidity', 'temperature', 'humidity') AS metric, msg_timestamp FROM topic_messages)
SELECT
    pauses.metric, last_message_at, resumed_at,
    count(DISTINCT date_trunc('minute', msg_timestamp)) AS missed_minutes, count(*) AS other_messages
FROM other_topic
ASOF JOIN pauses ON pauses.metric = other_topic.metric AND msg_timestamp >= last_message_at
WHERE date_trunc('minute', msg_timestamp) > date_trunc('minute', last_message_at)
    AND coalesce(date_trunc('minute', msg_timestamp) < date_trunc('minute', resumed_at), true)
GROUP BY ALL
HAVING missed_minutes >= 5

SELECT
    warehouse_id, event_time::DATE AS event_date,
    count(*) FILTER (state = 'critical') AS critical_pairs,
    count(*) FILTER (state = 'hot') AS hot_pairs,
    count(*) FILTER (state = 'humid') AS humid_pairs,
    count(*) FILTER (state = 'safe') AS safe_pairs,
    count(*) FILTER (state = 'critical') / count(*) AS critical_share
FROM history_pairs
GROUP BY ALL

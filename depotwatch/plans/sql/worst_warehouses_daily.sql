SELECT
    event_date, metric,
    row_number() OVER (
        PARTITION BY event_date, metric ORDER BY alerts / readings DESC, alerts DESC, warehouse_id
    )::INTEGER AS place,
    warehouse_id, readings, alerts, alerts / readings AS alert_share
FROM (
    SELECT event_date, metric, warehouse_id, count(*) AS readings, count(*) FILTER (is_high) AS alerts
    FROM history_readings
    WHERE is_complete
    GROUP BY ALL
)
WHERE readings >= 12 AND alerts >= 1
QUALIFY place <= 10

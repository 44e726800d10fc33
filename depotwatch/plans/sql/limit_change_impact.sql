WITH winners AS (
    SELECT * FROM limit_changes
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, metric, valid_from ORDER BY entered_at DESC, change_id DESC
    ) = 1
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY warehouse_id, metric ORDER BY valid_from) AS valid_until FROM winners
)
SELECT
    change_id, p.warehouse_id, p.metric, valid_from, max_allowed,
    count(reading) AS readings,
    count(*) FILTER (reading > max_allowed) AS alerts,
    count(*) FILTER (is_high AND reading <= max_allowed) AS muted,
    count(*) FILTER (NOT is_high AND reading > max_allowed) AS added
FROM periods p
LEFT JOIN history_readings r
    ON r.warehouse_id = p.warehouse_id AND r.metric = p.metric
    AND event_time >= valid_from AND event_time < coalesce(valid_until, 'infinity')
WHERE max_allowed IS NOT NULL
GROUP BY ALL

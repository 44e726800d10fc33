SELECT
    warehouse_id, metric, valid_from,
    lead(valid_from) OVER (PARTITION BY warehouse_id, metric ORDER BY valid_from) AS valid_until,
    max_allowed, change_id
FROM (
    FROM limit_changes
    WHERE valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY warehouse_id, metric, valid_from ORDER BY entered_at DESC, change_id DESC
    )
)

WITH located AS (
    FROM history_readings WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND threshold IS NOT NULL
)
SELECT
    warehouse_id, metric, event_date, count(*) AS readings,
    count(*) FILTER (is_alone) AS unpaired, count(*) FILTER (is_alone AND is_high) AS unpaired_high
FROM (
    SELECT
        *,
        NOT EXISTS (
            FROM located other
            WHERE other.warehouse_id = own.warehouse_id AND other.metric <> own.metric
                AND abs(epoch_us(other.event_time) - epoch_us(own.event_time)) <= 10000000
        ) AS is_alone
    FROM located own
)
GROUP BY ALL

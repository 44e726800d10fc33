WITH located AS (
    SELECT
        warehouse_id, metric, epoch_us(event_time) AS instant,
        quantile_disc(epoch_us(ingest_time) - instant, 0.5) OVER one_day AS delay,
        count(*) OVER one_day AS day_rows
    FROM history_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL AND threshold IS NOT NULL
    WINDOW one_day AS (PARTITION BY warehouse_id, metric, ingest_time::DATE)
),
timed AS (SELECT *, instant + if(day_rows >= 10, delay, 0) AS corrected FROM located)
SELECT
    warehouse_id, count(*) AS readings,
    count(*) FILTER (NOT is_paired) AS unpaired, count(*) FILTER (NOT would_pair) AS unpaired_if_corrected
FROM (
    SELECT
        warehouse_id,
        EXISTS (
            FROM timed other
            WHERE other.warehouse_id = own.warehouse_id AND other.metric <> own.metric
                AND abs(other.instant - own.instant) <= 10000000
        ) AS is_paired,
        EXISTS (
            FROM timed other
            WHERE other.warehouse_id = own.warehouse_id AND other.metric <> own.metric
                AND abs(other.corrected - own.corrected) <= 10000000
        ) AS would_pair
    FROM timed own
)
GROUP BY ALL

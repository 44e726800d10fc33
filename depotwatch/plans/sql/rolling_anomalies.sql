SELECT
    warehouse_id, metric, event_time, reading,
    n AS context_points, s / n AS context_mean, sqrt(n * q - s * s) / n AS context_sd
FROM (
    SELECT
        *, count(*) OVER context AS n, sum(reading) OVER context AS s, sum(reading::HUGEINT * reading) OVER context AS q
    FROM history_points
    WINDOW context AS (
        PARTITION BY warehouse_id, metric
        ORDER BY epoch_us(event_time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
    )
)
WHERE n >= 12 AND n * q > s * s AND (n::HUGEINT * reading - s) * (n::HUGEINT * reading - s) > 9 * (n * q - s * s)

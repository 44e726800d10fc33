WITH holds AS (
    SELECT
        *, epoch_us(event_time) AS since,
        lead(epoch_us(event_time)) OVER (PARTITION BY warehouse_id, metric ORDER BY event_time) AS next_point
    FROM history_points
    QUALIFY next_point IS NOT NULL
),
pieces AS (
    SELECT
        *,
        least(next_point, since + 7200000000, epoch_us(event_date + 1)) - greatest(since, epoch_us(event_date)) AS held
    FROM (SELECT *, event_time::DATE + unnest([0, 1]) AS event_date FROM holds)
)
SELECT
    warehouse_id, metric, event_date,
    sum(held) / 1e6 AS observed_seconds,
    sum(if(is_high, held, 0)) / 1e6 AS high_seconds,
    sum(held::HUGEINT * reading) / sum(held) AS weighted_mean
FROM pieces
WHERE held > 0
GROUP BY ALL

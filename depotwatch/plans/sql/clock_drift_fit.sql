-- y is twice a day's median delay in microseconds, a whole number, so that the slope is free of rounding.
WITH days AS (
    SELECT
        warehouse_id, metric, (ingest_time::DATE - DATE '1970-01-01')::HUGEINT AS x,
        list_sort(list(epoch_us(ingest_time) - epoch_us(event_time))) AS delays
    FROM sensor_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT
    warehouse_id, metric, count(*) AS days_used,
    median(y::DOUBLE) / 2e6 AS typical_delay_seconds,
    (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) / 2e6 AS drift_seconds_per_day
FROM (SELECT *, delays[(len(delays) + 1) // 2] + delays[len(delays) // 2 + 1] AS y FROM days)
GROUP BY ALL
HAVING days_used >= 3

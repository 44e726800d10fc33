WITH RECURSIVE counts AS (
    SELECT warehouse_id, metric, reading::HUGEINT AS x, count(*) AS copies
    FROM sensor_readings
    WHERE warehouse_id IS NOT NULL AND reading IS NOT NULL
    GROUP BY ALL
),
passes AS (
    SELECT
        warehouse_id, metric, sum(copies) AS n, sum(copies * x) AS s, sum(copies * x * x) AS q,
        min(x) AS low, max(x) AS high
    FROM counts
    GROUP BY ALL
    UNION ALL
    SELECT warehouse_id, metric, sum(copies), sum(copies * x), sum(copies * x * x), min(x), max(x)
    FROM passes
    JOIN counts USING (warehouse_id, metric)
    WHERE x BETWEEN low AND high AND (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)
    GROUP BY warehouse_id, metric
    HAVING sum(copies) < max(n)
)
SELECT
    warehouse_id, metric, min(n)::BIGINT AS kept, (max(n) - min(n))::BIGINT AS removed,
    arg_min(s / n, n) AS baseline_mean, arg_min(sqrt(n * q - s * s) / n, n) AS baseline_sd
FROM passes
GROUP BY ALL

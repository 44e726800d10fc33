WITH episodes AS (
    SELECT
        warehouse_id, metric, last(next_time ORDER BY event_time) AS recovered_at,
        (epoch_us(coalesce(recovered_at, max(event_time))) - epoch_us(min(event_time))) // 3600000000 + 1 AS hours
    FROM (
        SELECT *, count(*) FILTER (NOT is_high) OVER in_order AS run, lead(event_time) OVER in_order AS next_time
        FROM history_points
        WINDOW in_order AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
    )
    WHERE is_high
    GROUP BY warehouse_id, metric, run
),
steps AS (
    SELECT
        coalesce(region_name, 'unknown') AS region, metric, hours,
        (sum(count(*)) OVER (PARTITION BY region, metric ORDER BY hours DESC))::BIGINT AS ongoing,
        count(recovered_at) AS recovered
    FROM episodes
    LEFT JOIN warehouses USING (warehouse_id)
    GROUP BY region, metric, hours
)
SELECT
    region AS region_name, metric, hours, ongoing, recovered,
    product(1 - recovered / ongoing) OVER (PARTITION BY region, metric ORDER BY hours) AS still_high_share
FROM steps

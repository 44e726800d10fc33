WITH hours AS (
    SELECT
        warehouse_id, date_trunc('hour', event_time) AS hour_start,
        avg(reading) FILTER (metric = 'temperature' AND reading BETWEEN 0 AND 120) AS t,
        avg(reading) FILTER (metric = 'humidity' AND reading BETWEEN 1 AND 100) AS h
    FROM sensor_readings
    WHERE warehouse_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), described AS (
    SELECT
        *, ln(h / 100) + 17.62 * t / (243.12 + t) AS g,
        avg(t) OVER (
            PARTITION BY warehouse_id ORDER BY epoch(hour_start) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
        ) AS goods_temperature
    FROM hours
)
SELECT
    warehouse_id, hour_start, 243.12 * g / (17.62 - g) AS dew_point, goods_temperature,
    coalesce(dew_point > goods_temperature, false) AS at_risk
FROM described
WHERE g IS NOT NULL

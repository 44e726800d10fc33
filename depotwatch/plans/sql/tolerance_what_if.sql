WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, warehouse_id, metric, epoch_us(event_time) AS instant FROM sensor_readings
),
near AS (
    SELECT t.row_no AS temperature_row, h.row_no AS humidity_row, abs(t.instant - h.instant) AS apart
    FROM numbered t
    JOIN numbered h USING (warehouse_id)
    WHERE t.metric = 'temperature' AND h.metric = 'humidity' AND apart <= 60000000
)
SELECT
    tolerance_seconds, count(apart) AS pairs,
    count(DISTINCT temperature_row) AS paired_temperatures, count(DISTINCT humidity_row) AS paired_humidities
FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS tolerance_seconds)
LEFT JOIN near ON apart <= tolerance_seconds * 1000000
GROUP BY ALL

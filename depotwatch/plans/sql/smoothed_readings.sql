WITH RECURSIVE steps AS (
    SELECT
        warehouse_id, metric, event_time, plausible AS reading,
        row_number() OVER in_order AS step,
        pow(0.5, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order) / 7200e6) AS k
    FROM history_points
    WHERE plausible IS NOT NULL
    WINDOW in_order AS (PARTITION BY warehouse_id, metric ORDER BY event_time)
),
walked AS (
    SELECT warehouse_id, metric, step, reading::DOUBLE AS smoothed FROM steps WHERE step = 1
    UNION ALL
    SELECT warehouse_id, metric, steps.step, k * smoothed + (1 - k) * reading
    FROM walked
    JOIN steps USING (warehouse_id, metric)
    WHERE steps.step = walked.step + 1
)
SELECT warehouse_id, metric, event_time, reading, smoothed FROM steps JOIN walked USING (warehouse_id, metric, step)

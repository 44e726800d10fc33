WITH known AS (
    SELECT
        warehouse_id, event_time AS changed_at,
        last_value(max(reading) FILTER (metric = 'temperature') IGNORE NULLS) OVER in_order AS temperature,
        last_value(max(reading) FILTER (metric = 'humidity') IGNORE NULLS) OVER in_order AS humidity
    FROM history_points
    GROUP BY warehouse_id, event_time
    WINDOW in_order AS (PARTITION BY warehouse_id ORDER BY event_time)
),
states AS (
    SELECT
        *,
        if(temperature > 80, if(humidity > 70, 'critical', 'hot'), if(humidity > 70, 'humid', 'safe')) AS state,
        lag(state) OVER (PARTITION BY warehouse_id ORDER BY changed_at) AS previous_state
    FROM known
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
)
SELECT
    warehouse_id, changed_at, previous_state, state, temperature, humidity,
    lead(changed_at) OVER (PARTITION BY warehouse_id ORDER BY changed_at) AS next_change_at
FROM states
WHERE state IS DISTINCT FROM previous_state

WITH widths AS (
    SELECT
        string_agg(chr(code::INTEGER + 65248), '' ORDER BY code) AS wide,
        string_agg(chr(code::INTEGER), '' ORDER BY code) AS narrow
    FROM range(33, 127) codes(code)
),
spellings AS (
    SELECT warehouse_id, upper(trim(split_part(translate(warehouse_id, wide, narrow), '/', 1), ' ')) AS spelling
    FROM (SELECT warehouse_id FROM sensor_readings UNION SELECT warehouse_id FROM warehouses), widths
),
registered AS (FROM spellings SEMI JOIN warehouses USING (warehouse_id)),
strangers AS (
    SELECT warehouse_id AS sent_id, spelling, count(*) AS readings, count(*) FILTER (is_high) AS alerts
    FROM history_readings
    JOIN spellings USING (warehouse_id)
    ANTI JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
)
SELECT sent_id, warehouse_id, readings, alerts
FROM strangers
JOIN registered USING (spelling)
WHERE spelling <> ''
QUALIFY count(*) OVER (PARTITION BY sent_id) = 1

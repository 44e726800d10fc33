WITH RECURSIVE hot AS (
    SELECT warehouse_id, site_id, list(DISTINCT hour_start) AS hot_hours
    FROM history_readings
    JOIN warehouses USING (warehouse_id)
    WHERE is_complete AND is_high AND metric = 'temperature'
    GROUP BY ALL
),
linked AS (
    SELECT a.warehouse_id, b.warehouse_id AS other, len(list_intersect(a.hot_hours, b.hot_hours)) AS shared
    FROM hot a
    JOIN hot b ON a.site_id = b.site_id AND a.warehouse_id <> b.warehouse_id
    WHERE shared >= 3 AND 5 * shared >= len(a.hot_hours) + len(b.hot_hours) - shared
),
reached AS (
    SELECT warehouse_id, warehouse_id AS other FROM warehouses
    UNION
    SELECT reached.warehouse_id, linked.other FROM reached JOIN linked ON linked.warehouse_id = reached.other
)
SELECT
    warehouse_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.warehouse_id = reached.warehouse_id) AS links
FROM reached
GROUP BY warehouse_id

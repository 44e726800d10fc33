SELECT
    metric,
    CASE grouping(region_name, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'region' ELSE 'fleet' END AS grain,
    region_name, site_id,
    count(*) AS readings,
    count(*) FILTER (is_high) AS alerts,
    count(DISTINCT warehouse_id) FILTER (is_high) AS alerting_warehouses
FROM (
    SELECT
        metric, warehouse_id, is_high,
        coalesce(region_name, 'unknown') AS region_name, coalesce(site_id, 'unknown') AS site_id
    FROM history_readings
    LEFT JOIN warehouses USING (warehouse_id)
    WHERE reading IS NOT NULL
)
GROUP BY metric, ROLLUP (region_name, site_id)

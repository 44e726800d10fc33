WITH daily AS (
    SELECT warehouse_id, metric, event_date, site_id, median(reading::DOUBLE) AS own_median
    FROM history_readings
    JOIN warehouses USING (warehouse_id)
    WHERE is_complete
    GROUP BY ALL
)
SELECT
    own.warehouse_id, metric, event_date, site_id, own.own_median,
    median(peer.own_median) AS peer_median, count(*) AS peers
FROM daily own
JOIN daily peer USING (metric, event_date, site_id)
WHERE peer.warehouse_id <> own.warehouse_id
GROUP BY own.warehouse_id, metric, event_date, site_id, own.own_median
HAVING peers >= 2 AND abs(own.own_median - peer_median) > 3

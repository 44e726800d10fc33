SELECT
    batch_id, coalesce(found, 0) AS pairs,
    format(
        '--- Batch Gabungan {} (Data Diproses: {}) ---',
        batch_id, strftime(make_timestamp((slot + 1) * 5000000), '%Y-%m-%d %H:%M:%S.%g')
    ) AS banner,
    CASE WHEN found IS NULL THEN 'Tidak ada data gabungan untuk diproses di batch ini.' END AS notice
FROM (SELECT slot, row_number() OVER (ORDER BY slot) - 1 AS batch_id FROM topic_readings GROUP BY slot)
LEFT JOIN (SELECT slot, count(*) AS found FROM topic_pairs GROUP BY slot) USING (slot)

-- uses: seeded_records AS raw_orders, seeded_records AS raw_order_items
-- uses: seeded_records AS raw_customers, seeded_records AS raw_products
-- uses: profile_null_rates, profile_referential_integrity, check_run_summary
WITH widths (dataset, width) AS (
    VALUES ('raw_orders', 6), ('raw_order_items', 5), ('raw_customers', 6), ('raw_products', 5)
)
SELECT 'volume' AS panel, dataset AS subject, 'columns' AS measure, width::DOUBLE AS value FROM widths
UNION ALL
SELECT 'volume', dataset, 'rows', count(line_id)
FROM widths LEFT JOIN seeded_records USING (dataset) GROUP BY ALL
UNION ALL
SELECT 'null_rate', table_name, column_name, 100 * null_count / row_count FROM profile_null_rates
UNION ALL
SELECT 'orphans', check_name, 'rows', orphaned FROM profile_referential_integrity
UNION ALL
SELECT 'tests', 'latest', unnest(['total', 'passed', 'failed']), unnest([total, passed, failed])
FROM (SELECT * FROM check_run_summary ORDER BY finished_at DESC, run_id DESC LIMIT 1)
WHERE total > 0

-- uses: seeded_records AS raw_orders, seeded_records AS raw_order_items
-- uses: seeded_records AS raw_customers, seeded_records AS raw_products
-- uses: warehouse_run, check_suite_run
SELECT table_name, row_count, rejected_lines,
       ifnull(checks, 0) AS checks, ifnull(failed, 0) AS failed, ifnull(failures, 0) AS failures
FROM (
    SELECT table_name,
           count(*) FILTER (outcome = 'loaded') AS row_count,
           count(*) FILTER (outcome <> 'loaded') AS rejected_lines
    FROM unnest(['raw_orders', 'raw_order_items', 'raw_customers', 'raw_products']) AS t (table_name)
    LEFT JOIN seed_load ON dataset = table_name
    GROUP BY ALL
    UNION ALL SELECT model, row_count, 0 FROM warehouse_run)
LEFT JOIN check_suite_run USING (table_name)

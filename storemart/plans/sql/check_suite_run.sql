-- uses: source_checks, intermediate_and_report_checks, fact_checks, dimension_checks
-- uses: order_date_failures, revenue_consistency, quantity_failures
SELECT table_name,
       count(*) AS checks,
       count(*) FILTER (found = 0) AS passed,
       count(*) FILTER (found > 0) AS failed,
       sum(found)::BIGINT AS failures,
       if(max(found) > 0, 'fail', 'pass') AS status
FROM (
    SELECT table_name, failures AS found FROM source_checks
    UNION ALL SELECT table_name, failures FROM intermediate_and_report_checks
    UNION ALL SELECT table_name, failures FROM fact_checks
    UNION ALL SELECT table_name, failures FROM dimension_checks
    UNION ALL SELECT 'fct_orders', count(*) FROM order_date_failures
    UNION ALL SELECT 'fct_orders', count(*) FROM revenue_consistency
    UNION ALL SELECT 'fct_order_items', count(*) FROM quantity_failures)
GROUP BY table_name

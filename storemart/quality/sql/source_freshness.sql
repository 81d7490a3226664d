SELECT scope, region, max_order_date,
       (DATE '2026-03-31' - max_order_date) * 24 + 12 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn'
            ELSE 'pass' END AS status,
       future_rows
FROM (
    SELECT 'table' AS scope, NULL AS region, max(order_date) AS max_order_date,
           count(*) FILTER (order_date > DATE '2026-03-31') AS future_rows
    FROM raw_orders
    UNION ALL
    SELECT 'region', trim(region, ' '), max(order_date),
           count(*) FILTER (order_date > DATE '2026-03-31')
    FROM raw_orders WHERE region IS NOT NULL GROUP BY ALL)

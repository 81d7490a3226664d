-- uses: stg_customers, int_customer_orders
SELECT stg_customers.*,
       history.* EXCLUDE (customer_id) REPLACE (
           ifnull(history.total_orders, 0) AS total_orders,
           ifnull(history.total_revenue, 0) AS total_revenue,
           ifnull(history.avg_order_value, 0) AS avg_order_value,
           ifnull(history.days_since_last_order, 9999) AS days_since_last_order,
           ifnull(history.completed_orders, 0) AS completed_orders,
           ifnull(history.failed_orders, 0) AS failed_orders),
       CASE WHEN history.total_orders IS NULL THEN 'new'
            WHEN history.last_order_date IS NULL THEN 'unknown'
            WHEN history.last_order_date >= DATE '2026-03-31' - 90 THEN 'active'
            WHEN history.last_order_date >= DATE '2026-03-31' - 365 THEN 'returning'
            ELSE 'churned' END AS customer_segment,
       CASE WHEN ifnull(history.total_revenue, 0) = 0 THEN 'no_orders'
            WHEN history.total_revenue < 100 THEN 'bronze'
            WHEN history.total_revenue < 500 THEN 'silver'
            WHEN history.total_revenue < 2000 THEN 'gold'
            ELSE 'platinum' END AS lifetime_value_tier
FROM stg_customers LEFT JOIN int_customer_orders AS history USING (customer_id)

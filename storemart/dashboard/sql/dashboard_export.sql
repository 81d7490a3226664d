-- uses: fct_orders, stg_products
WITH categories AS (
    SELECT order_id, first(category ORDER BY line_total DESC, category) AS category
    FROM stg_order_items JOIN stg_products USING (product_id)
    WHERE line_total IS NOT NULL AND category <> ''
    GROUP BY order_id
), segments AS (
    SELECT customer_id, DATE '2026-03-31' - max(order_date) AS idle,
           CASE WHEN idle > 365 THEN 'churned' WHEN idle > 90 THEN 'returning'
                WHEN idle IS NULL THEN 'unknown' ELSE 'active' END AS customer_segment
    FROM fct_orders SEMI JOIN raw_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT order_id, order_date, nullif(region, '') AS region, nullif(status, '') AS status,
       category, customer_id, total_amount, customer_segment
FROM fct_orders LEFT JOIN categories USING (order_id) LEFT JOIN segments USING (customer_id)

-- uses: fct_order_items
SELECT order_year, product_category, product_price_tier AS price_tier,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (failed) AS failed_orders,
       100 * failed_orders / orders AS failed_pct,
       ifnull(sum(line_total) FILTER (failed), 0)::DECIMAL(30, 2) AS lost_revenue
FROM (SELECT *, order_status IN ('cancelled', 'refunded') AS failed FROM fct_order_items)
GROUP BY 1, 2, 3

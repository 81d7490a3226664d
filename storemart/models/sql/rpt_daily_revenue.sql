-- uses: fct_order_items
SELECT order_date AS report_date, region, product_category, order_year, order_month,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_items_sold,
       sum(if(is_revenue_recognized, line_total, 0))::DECIMAL(30, 2) AS total_revenue,
       sum(line_total)::DOUBLE / total_orders AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM fct_order_items
GROUP BY 1, 2, 3, 4, 5

-- uses: shown_orders
SELECT ifnull(sum(total_amount), 0)::DECIMAL(30, 2) AS total_revenue,
       count(*) AS total_orders,
       ifnull(avg(total_amount), 0) AS avg_order_value,
       count(DISTINCT customer_id) AS active_customers
FROM shown_orders

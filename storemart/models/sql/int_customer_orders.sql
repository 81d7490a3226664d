-- uses: stg_orders, order_totals
SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       sum(amount)::DECIMAL(30, 2) AS total_revenue,
       avg(amount) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (DATE '2026-03-31' - max(order_date))::INT AS days_since_last_order,
       count(DISTINCT order_id) FILTER (status = 'completed') AS completed_orders,
       count(DISTINCT order_id) FILTER (status IN ('cancelled', 'refunded')) AS failed_orders
FROM stg_orders LEFT JOIN order_totals USING (order_id)
GROUP BY ALL

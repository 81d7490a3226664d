-- uses: fct_orders
WITH history AS (
    SELECT customer_id,
           min(DATE '2025-03-31' - order_date) FILTER (order_date <= DATE '2025-03-31') AS idle_then,
           min(DATE '2026-03-31' - order_date) AS idle_now,
           ifnull(sum(total_amount), 0) AS spent
    FROM (SELECT DISTINCT customer_id FROM raw_customers)
    LEFT JOIN (SELECT * FROM fct_orders WHERE order_date <= DATE '2026-03-31') USING (customer_id)
    GROUP BY ALL
)
SELECT CASE WHEN idle_then <= 90 THEN 'active' WHEN idle_then <= 365 THEN 'returning'
            WHEN idle_then > 365 THEN 'churned' ELSE 'new' END AS from_segment,
       CASE WHEN idle_now <= 90 THEN 'active' WHEN idle_now <= 365 THEN 'returning'
            WHEN idle_now > 365 THEN 'churned' ELSE 'new' END AS to_segment,
       CASE WHEN spent = 0 THEN 'no_orders' WHEN spent < 100 THEN 'bronze'
            WHEN spent < 500 THEN 'silver' WHEN spent < 2000 THEN 'gold'
            ELSE 'platinum' END AS lifetime_value_tier,
       count(*) AS customers, sum(spent)::DECIMAL(30, 2) AS revenue
FROM history GROUP BY ALL

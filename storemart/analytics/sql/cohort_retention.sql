-- uses: fct_orders
WITH placed AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date,
           strftime(first_date, '%Y-%m') AS cohort_month
    FROM fct_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', first_date, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       100 * customers / cohort_size AS retention_pct,
       sum(total_amount)::DECIMAL(30, 2) AS revenue
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 4

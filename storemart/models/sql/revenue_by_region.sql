-- uses: fct_order_items
WITH months AS (
    SELECT region, order_year, order_month,
           sum(line_total)::DECIMAL(30, 2) AS revenue,
           lag(revenue) OVER (
               PARTITION BY region ORDER BY order_year * 12 + order_month NULLS LAST) AS previous,
           count(DISTINCT order_id) AS total_orders,
           sum(quantity)::BIGINT AS total_items,
           count(DISTINCT customer_id) AS unique_customers
    FROM fct_order_items
    WHERE is_revenue_recognized
    GROUP BY 1, 2, 3
), in_cents AS (
    SELECT *, ((revenue - previous) * 100)::HUGEINT AS change, (previous * 100)::HUGEINT AS base
    FROM months
)
SELECT region, order_year, order_month,
       revenue AS monthly_revenue,
       previous AS prev_month_revenue,
       if(base > 0, (sign(change) * ((abs(change) * 20000 + base) // (2 * base)))::DECIMAL(28, 0)
                    * 0.01, NULL)::DECIMAL(30, 2) AS mom_growth_pct,
       dense_rank() OVER (
           PARTITION BY order_year, order_month ORDER BY revenue DESC NULLS LAST
       )::INT AS region_revenue_rank,
       total_orders, total_items, unique_customers
FROM in_cents

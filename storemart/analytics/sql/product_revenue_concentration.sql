-- uses: recognised_sales
SELECT product_id, revenue, row_number() OVER best_first AS sort_order,
       (sum(revenue) OVER best_first)::DECIMAL(30, 2) AS cumulative_revenue,
       100 * cumulative_revenue::DOUBLE / sum(revenue) OVER () AS cumulative_pct
FROM (SELECT product_id, sum(amount)::DECIMAL(30, 2) AS revenue FROM recognised_sales GROUP BY ALL)
WHERE revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_id)

-- uses: recognised_sales
WITH sales AS (
    SELECT region, order_year, order_month, product_id,
           sum(amount)::DECIMAL(30, 2) AS revenue, ifnull(sum(quantity), 0)::BIGINT AS units
    FROM recognised_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT region, order_year, order_month,
       row_number() OVER (market ORDER BY revenue DESC, product_id)::INT AS sort_order,
       product_id, revenue, units,
       if(sum(revenue) OVER market > 0,
          100 * revenue::DOUBLE / sum(revenue) OVER market, NULL) AS share_pct
FROM sales
WINDOW market AS (PARTITION BY region, order_year, order_month)
QUALIFY sort_order <= 5

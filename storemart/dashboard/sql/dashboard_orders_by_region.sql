-- uses: shown_orders
SELECT region, count(*) AS orders, row_number() OVER (ORDER BY orders DESC, region)::INT AS sort_order
FROM shown_orders GROUP BY region

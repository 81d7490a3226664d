-- uses: shown_orders
SELECT customer_segment AS segment, count(*) AS orders, 100 * orders / sum(orders) OVER () AS share_pct
FROM shown_orders WHERE customer_segment IS NOT NULL GROUP BY 1

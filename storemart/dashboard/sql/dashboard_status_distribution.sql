-- uses: shown_orders
SELECT status, count(*) AS orders, 100 * orders / sum(orders) OVER () AS share_pct
FROM shown_orders WHERE status IS NOT NULL GROUP BY 1

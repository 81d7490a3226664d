-- uses: fct_orders
SELECT * FROM (SELECT DISTINCT * FROM fct_orders WHERE order_date >= DATE '2024-01-01')
QUALIFY count(*) OVER (PARTITION BY order_id) = 1

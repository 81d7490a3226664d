-- uses: fct_orders
SELECT order_id, order_date, if(order_year < 2020, 'too_old', 'future') AS reason
FROM fct_orders
WHERE order_date NOT BETWEEN DATE '2020-01-01' AND DATE '2026-03-31'

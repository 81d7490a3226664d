-- uses: fct_order_items
SELECT *, ifnull(line_total, 0) AS amount, strftime(order_date, '%Y-%m') AS month
FROM fct_order_items WHERE is_revenue_recognized

-- uses: fct_orders, fct_order_items
SELECT order_id, total_amount AS reported_total, computed_total,
       abs(total_amount - computed_total)::DECIMAL(30, 2) AS difference
FROM fct_orders
JOIN (SELECT order_id, sum(line_total)::DECIMAL(30, 2) AS computed_total
      FROM fct_order_items GROUP BY ALL) USING (order_id)
WHERE difference > 0.01

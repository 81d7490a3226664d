-- uses: stg_orders, order_totals
SELECT order_id, customer_id, order_date, order_year, order_month, region, status, currency,
       ifnull(amount, 0)::DECIMAL(30, 2) AS total_amount,
       ifnull(units, 0)::BIGINT AS item_count,
       ifnull(lines, 0) AS line_item_count,
       status = 'completed' AS is_completed
FROM stg_orders LEFT JOIN order_totals USING (order_id)

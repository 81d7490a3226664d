-- uses: shown_orders
SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount)::DECIMAL(30, 2) AS revenue
FROM shown_orders GROUP BY ALL

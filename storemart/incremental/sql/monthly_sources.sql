-- The order fact as a full build would give it at each of the four cut-offs.
-- uses: deliveries, order_totals
SELECT order_id, customer_id, order_date,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       region, status, currency,
       ifnull(amount, 0)::DECIMAL(30, 2) AS total_amount,
       ifnull(units, 0)::BIGINT AS item_count,
       ifnull(lines, 0) AS line_item_count,
       status = 'completed' AS is_completed,
       run::INT AS last_run
FROM (
    SELECT * FROM deliveries JOIN range(1, 5) AS runs (run) ON loaded_at < make_date(2026, run, 1)
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY run, order_id))
LEFT JOIN order_totals USING (order_id)
WHERE status NOT IN ('test', 'sample')

-- uses: shown_orders
SELECT category, sum(total_amount)::DECIMAL(30, 2) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, category)::INT AS sort_order
FROM shown_orders WHERE category IS NOT NULL GROUP BY category
QUALIFY sort_order <= 10

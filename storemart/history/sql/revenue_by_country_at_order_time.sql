-- uses: fct_orders, customer_sightings
SELECT order_year, run IS NOT NULL AS in_history, country,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(total_amount)::DECIMAL(30, 2) AS revenue
FROM (
    SELECT * FROM fct_orders
    ASOF LEFT JOIN (SELECT DISTINCT extracted_at FROM customer_sightings)
        ON order_date::TIMESTAMP >= extracted_at
    WHERE is_completed AND order_date IS NOT NULL)
LEFT JOIN customer_sightings USING (customer_id, extracted_at)
GROUP BY ALL

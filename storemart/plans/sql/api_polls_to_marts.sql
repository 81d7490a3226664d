-- Drawn statuses are never test or sample, so the products do not depend on the draws.
-- uses: ingest_products, ingest_order_items
WITH recency AS (
    SELECT fetch_id, row_number() OVER (ORDER BY date_trunc('second', fetched_at), fetch_id) AS newness
    FROM api_fetches
), products AS (
    SELECT * FROM ingest_products JOIN recency USING (fetch_id)
    QUALIFY newness = max(newness) OVER (PARTITION BY product_id)
), lines AS (
    SELECT product_id, quantity, fetched_at::DATE AS order_date
    FROM ingest_order_items JOIN recency USING (fetch_id) JOIN api_fetches USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY newness DESC, item_pos DESC) = 1
)
SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
       subcategory,
       CASE WHEN unit_price_cents < 1500 THEN 'budget'
            WHEN unit_price_cents < 15000 THEN 'standard'
            ELSE 'premium' END AS price_tier,
       unit_price_cents, (unit_price_cents * 0.01)::DECIMAL(12, 2) AS unit_price,
       count(order_date) AS times_ordered, ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
       max(order_date) AS last_order_date, count(order_date) > 0 AS is_active
FROM products LEFT JOIN lines USING (product_id)
GROUP BY ALL

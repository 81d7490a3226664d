-- uses: stg_orders
SELECT product_id, catalog_cents, count(*) AS line_count,
       count(*) FILTER (unit_price_cents < catalog_cents) AS lines_below,
       count(*) FILTER (unit_price_cents > catalog_cents) AS lines_above,
       min(unit_price_cents) AS min_paid_cents, max(unit_price_cents) AS max_paid_cents,
       sum(quantity * (unit_price_cents::BIGINT - catalog_cents) * 0.01)::DECIMAL(30, 2) AS revenue_gap
FROM raw_order_items
JOIN stg_orders USING (order_id)
JOIN (SELECT product_id, unit_price_cents AS catalog_cents FROM raw_products) USING (product_id)
WHERE quantity IS NOT NULL AND unit_price_cents IS NOT NULL AND catalog_cents IS NOT NULL
GROUP BY ALL

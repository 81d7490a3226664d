SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category,
       trim(subcategory, ' ') AS subcategory,
       unit_price_cents,
       (unit_price_cents * 0.01)::DECIMAL(12, 2) AS unit_price,
       CASE WHEN unit_price_cents < 1500 THEN 'budget'
            WHEN unit_price_cents < 15000 THEN 'standard'
            ELSE 'premium' END AS price_tier
FROM raw_products

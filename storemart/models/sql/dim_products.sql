-- uses: stg_products, int_order_items_enriched
SELECT product_id, product_name, category, subcategory, price_tier, unit_price_cents, unit_price,
       activity.*, times_ordered > 0 AS is_active
FROM stg_products, LATERAL (
    SELECT count(*) AS times_ordered,
           ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
           max(order_date) AS last_order_date
    FROM int_order_items_enriched AS line
    WHERE line.product_id = stg_products.product_id) AS activity

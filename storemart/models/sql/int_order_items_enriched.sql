-- uses: stg_order_items, stg_orders, stg_products
SELECT line.* EXCLUDE (product_id),
       head.customer_id, head.order_date, head.order_year, head.order_month,
       head.status AS order_status, head.region, head.currency,
       product_id, product.product_name,
       product.category AS product_category,
       product.subcategory AS product_subcategory,
       product.price_tier AS product_price_tier,
       product.unit_price AS current_catalog_price
FROM stg_order_items AS line
JOIN stg_orders AS head USING (order_id)
JOIN stg_products AS product USING (product_id)

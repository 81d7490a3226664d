-- uses: stg_orders
SELECT DISTINCT order_id, product_id
FROM raw_order_items SEMI JOIN (SELECT * FROM stg_orders WHERE status = 'completed') USING (order_id)
WHERE product_id IS NOT NULL

-- uses: fct_orders, fct_order_items
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'fct_orders', 'customer_id', customer_id
    FROM fct_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'customer_id', customer_id
    FROM fct_order_items ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'order_id', order_id
    FROM fct_order_items ANTI JOIN fct_orders USING (order_id)
    UNION ALL
    SELECT 'fct_order_items', 'product_id', product_id
    FROM fct_order_items ANTI JOIN raw_products USING (product_id)
) AS dangling (table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL

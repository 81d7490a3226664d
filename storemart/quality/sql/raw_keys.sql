SELECT * FROM (VALUES
    ('raw_orders', 'order_id'), ('raw_order_items', 'order_item_id'),
    ('raw_customers', 'customer_id'), ('raw_customers', 'email'), ('raw_products', 'product_id')
) AS keys (table_name, column_name)

SELECT *, 'raw_orders' AS raw_table FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1

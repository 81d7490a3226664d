SELECT *, if(orphaned = 0, 'OK', 'ISSUE') AS status
FROM (
    SELECT 'orders_customers' AS check_name, count(*) AS orphaned FROM raw_orders AS child
    ANTI JOIN raw_customers AS parent ON child.customer_id IS NOT DISTINCT FROM parent.customer_id
    UNION ALL
    SELECT 'items_orders', count(*) FROM raw_order_items AS child
    ANTI JOIN raw_orders AS parent ON child.order_id IS NOT DISTINCT FROM parent.order_id
    UNION ALL
    SELECT 'items_products', count(*) FROM raw_order_items AS child
    ANTI JOIN raw_products AS parent ON child.product_id IS NOT DISTINCT FROM parent.product_id)

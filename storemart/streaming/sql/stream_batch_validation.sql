-- uses: batch_file_load
WITH linked AS (
    SELECT *,
           bool_or(dataset = 'customers' AND customer_id IS NOT NULL)
               OVER (PARTITION BY file_id, customer_id) AS has_customer,
           bool_or(dataset = 'orders' AND order_id IS NOT NULL)
               OVER (PARTITION BY file_id, order_id) AS has_order,
           bool_or(dataset = 'products' AND product_id IS NOT NULL)
               OVER (PARTITION BY file_id, product_id) AS has_product
    FROM batch_file_load
), counted AS (
    SELECT file_id,
           count(*) FILTER (dataset = 'orders') AS orders,
           count(*) FILTER (dataset = 'order_items') AS order_items,
           declared IS NOT DISTINCT FROM orders AS count_matches,
           count(*) FILTER (dataset = 'orders' AND NOT has_customer) AS orders_without_customer,
           count(*) FILTER (dataset = 'order_items' AND NOT has_order) AS items_without_order,
           count(*) FILTER (dataset = 'order_items' AND NOT has_product) AS items_without_product,
           count(*) FILTER (quantity <= 0) AS bad_quantities
    FROM (SELECT file_id, (batch ->> 'order_count')::BIGINT AS declared FROM good_batch_files)
    LEFT JOIN linked USING (file_id)
    GROUP BY file_id, declared
)
SELECT file_id,
       CASE WHEN orders IS NULL THEN 'unreadable'
            WHEN count_matches AND orders_without_customer + items_without_order
                                   + items_without_product + bad_quantities = 0 THEN 'ok'
            ELSE 'issue' END AS verdict,
       counted.* EXCLUDE (file_id)
FROM batch_files LEFT JOIN counted USING (file_id)

-- uses: batch_file_load
SELECT dataset,
       CASE dataset WHEN 'orders' THEN order_id WHEN 'order_items' THEN order_item_id
                    WHEN 'customers' THEN customer_id ELSE product_id END AS record_id,
       batch_timestamp, file_id, * EXCLUDE (dataset, batch_timestamp, file_id, record_pos)
FROM batch_file_load
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, record_id ORDER BY batch_timestamp DESC, file_id DESC, record_pos DESC) = 1

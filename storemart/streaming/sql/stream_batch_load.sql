-- uses: upserted_records AS raw_orders, upserted_records AS raw_order_items, fct_orders
SELECT fct_orders.* EXCLUDE (order_year, order_month, is_completed), batch_timestamp
FROM fct_orders JOIN upserted_records ON dataset = 'orders' AND record_id = fct_orders.order_id

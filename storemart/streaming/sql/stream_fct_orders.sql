-- uses: latest_deliveries AS raw_orders, fct_orders
SELECT fct_orders.*, loaded_at FROM fct_orders JOIN latest_deliveries USING (order_id)

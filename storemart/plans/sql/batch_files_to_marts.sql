-- uses: upserted_records AS raw_orders, upserted_records AS raw_order_items
-- uses: upserted_records AS raw_products, rpt_daily_revenue
SELECT * FROM rpt_daily_revenue

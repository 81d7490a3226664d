-- uses: int_order_items_enriched
SELECT order_item_id, order_id, customer_id, COLUMNS('^product_'),
       quantity, unit_price_cents, unit_price, line_total,
       order_date, order_year, order_month, order_status, region, currency,
       order_status = 'completed' AS is_revenue_recognized
FROM int_order_items_enriched

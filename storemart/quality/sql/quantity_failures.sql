-- uses: int_order_items_enriched
SELECT order_item_id, order_id, product_id, quantity FROM int_order_items_enriched WHERE quantity <= 0

-- uses: polled_entries
SELECT fetch_id, item_pos, order_id * 100 + item_pos AS order_item_id, order_id, product_id,
       quantity, unit_price_cents
FROM polled_entries

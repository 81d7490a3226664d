-- uses: ingest_batches, polled_carts
SELECT b.fetch_id, batch_timestamp[:10]::DATE AS order_date,
       order_count, item_count, customer_count, product_count,
       one.order_id AS first_order_id, one.cart.userId AS first_customer_id,
       two.order_id AS second_order_id, two.cart.userId AS second_customer_id
FROM ingest_batches AS b
LEFT JOIN polled_carts AS one ON one.fetch_id = b.fetch_id AND one.cart_pos = 0
LEFT JOIN polled_carts AS two ON two.fetch_id = b.fetch_id AND two.cart_pos = 1

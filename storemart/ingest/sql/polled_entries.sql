-- uses: polled_carts
SELECT fetch_id, order_id, entry.id AS product_id, entry.title, entry.category,
       ifnull(entry.quantity, 1) AS quantity,
       round_even(ifnull(entry.price, 0) * 100, 0)::INT AS unit_price_cents,
       (row_number() OVER (PARTITION BY fetch_id ORDER BY cart_pos, entry_pos) - 1)::INT AS item_pos
FROM (SELECT *, unnest(cart.products) AS entry, unnest(range(len(cart.products))) AS entry_pos
      FROM polled_carts)
WHERE entry.id IS NOT NULL

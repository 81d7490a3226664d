SELECT *, epoch_us(fetched_at) // 1000000 * 1000 + cart_pos AS order_id
FROM (SELECT fetch_id, fetched_at, unnest(carts) AS cart, unnest(range(len(carts))) AS cart_pos
      FROM api_fetches)

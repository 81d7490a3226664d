-- uses: polled_entries
SELECT fetch_id, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S') AS batch_timestamp,
       ifnull(len(carts), 0) AS order_count,
       ifnull(lines, 0) AS item_count,
       ifnull(len([u FOR u IN users IF u.id IS NOT NULL]), 0) AS customer_count,
       ifnull(products, 0) AS product_count,
       (ifnull(len(users), 0) + ifnull(list_sum([len(c.products) FOR c IN carts]), 0)
        - item_count - customer_count)::BIGINT AS rejected,
       ifnull(cents, 0)::BIGINT AS total_cents
FROM api_fetches LEFT JOIN (
    SELECT fetch_id, count(*) AS lines, count(DISTINCT product_id) AS products,
           sum(quantity::BIGINT * unit_price_cents) AS cents
    FROM polled_entries GROUP BY ALL) USING (fetch_id)

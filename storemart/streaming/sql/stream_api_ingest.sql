-- uses: ingest_batches, polled_carts
SELECT hour_start, batches, orders, order_items, ifnull(buyers, 0) AS customers, total_cents
FROM (SELECT date_trunc('hour', batch_timestamp::TIMESTAMP) AS hour_start, count(*) AS batches,
             sum(order_count)::BIGINT AS orders, sum(item_count)::BIGINT AS order_items,
             sum(total_cents)::BIGINT AS total_cents
      FROM ingest_batches GROUP BY 1)
LEFT JOIN (SELECT date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT cart.userId) AS buyers
           FROM polled_carts GROUP BY 1) USING (hour_start)

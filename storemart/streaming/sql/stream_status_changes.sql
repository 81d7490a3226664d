-- uses: deliveries
SELECT order_id, loaded_at AS changed_at,
       lag(status) OVER in_order AS from_status, status AS to_status,
       lag(loaded_at) OVER in_order AS since,
       (epoch_us(loaded_at) - epoch_us(since)) // 1000000 AS seconds_in_status
FROM (SELECT * FROM deliveries WHERE status IS NOT NULL
      QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY loaded_at))
WINDOW in_order AS (PARTITION BY order_id ORDER BY loaded_at)
QUALIFY since IS NOT NULL

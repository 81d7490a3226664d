-- uses: deliveries
SELECT time_bucket(INTERVAL 5 MINUTE, loaded_at) AS window_start, region,
       count(*) AS deliveries,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status IN ('cancelled', 'refunded')) AS failed,
       count(*) FILTER (order_date < loaded_at::DATE) AS backdated
FROM deliveries WHERE status NOT IN ('test', 'sample') GROUP BY ALL

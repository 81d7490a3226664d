SELECT DISTINCT order_id, loaded_at, customer_id, order_date,
       lower(trim(status, ' ')) AS status,
       trim(region, ' ') AS region,
       upper(trim(currency, ' ')) AS currency
FROM order_feed

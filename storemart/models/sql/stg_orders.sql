SELECT order_id, customer_id, order_date,
       lower(trim(status, ' ')) AS status,
       trim(region, ' ') AS region,
       upper(trim(currency, ' ')) AS currency,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month
FROM raw_orders
WHERE lower(trim(raw_orders.status, ' ')) NOT IN ('test', 'sample')

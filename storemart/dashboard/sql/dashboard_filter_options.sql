-- uses: stg_orders
SELECT region, row_number() OVER (ORDER BY region)::INT AS sort_order,
       (SELECT min(order_date) FROM stg_orders) AS min_date,
       (SELECT max(order_date) FROM stg_orders) AS max_date
FROM stg_orders WHERE region <> '' GROUP BY region

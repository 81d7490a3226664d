-- uses: stg_order_items
SELECT order_id, sum(line_total) AS amount, sum(quantity) AS units, count(*) AS lines
FROM stg_order_items
GROUP BY ALL

-- uses: deliveries
SELECT kind, (loaded_at::DATE - order_date)::INT AS days_late, count(*) AS deliveries,
       100 * sum(count(*)) OVER (PARTITION BY kind ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY kind) AS covered_pct
FROM (
    SELECT *, CASE WHEN row_number() OVER in_order = 1 THEN 'new'
                   WHEN state = lag(state) OVER in_order THEN 'resent'
                   ELSE 'changed' END AS kind
    FROM (SELECT *, json_array(customer_id, order_date, status, region, currency)::TEXT AS state
          FROM deliveries)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY loaded_at))
WHERE order_date IS NOT NULL
GROUP BY 1, 2

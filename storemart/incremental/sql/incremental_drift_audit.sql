-- uses: fct_orders_incremental, monthly_sources
SELECT coalesce(s.order_id, r.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing'
            WHEN r.order_id IS NULL THEN 'obsolete'
            ELSE 'stale' END AS drift,
       s.status AS stored_status, r.status AS rebuilt_status,
       s.order_date AS stored_date, r.order_date AS rebuilt_date,
       (if(r.is_completed, r.total_amount, 0)
        - if(s.is_completed, s.total_amount, 0))::DECIMAL(30, 2) AS revenue_gap
FROM fct_orders_incremental AS s
FULL JOIN (SELECT * FROM monthly_sources WHERE last_run = 4) AS r ON s.order_id = r.order_id
WHERE s.status IS DISTINCT FROM r.status OR s.customer_id IS DISTINCT FROM r.customer_id
   OR s.order_date IS DISTINCT FROM r.order_date OR s.region IS DISTINCT FROM r.region
   OR s.currency IS DISTINCT FROM r.currency

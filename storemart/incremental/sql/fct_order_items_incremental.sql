-- The line fact is built in full at each cut-off, and each build is compared with the one before.
-- uses: deliveries, stg_products
WITH runs (run, cutoff) AS (VALUES
    (1, TIMESTAMP '2026-01-01'), (2, TIMESTAMP '2026-03-01'),
    (3, TIMESTAMP '2026-03-30'), (4, TIMESTAMP 'infinity')
), heads AS (
    SELECT * FROM deliveries JOIN runs ON loaded_at < cutoff
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY run, order_id)
), items AS (
    SELECT DISTINCT * FROM order_item_feed JOIN runs ON loaded_at < cutoff
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY run, order_item_id)
), builds AS (
    SELECT run, order_item_id, order_id, customer_id, product_id, product_name,
           category AS product_category, subcategory AS product_subcategory,
           price_tier AS product_price_tier, quantity, items.unit_price_cents,
           (items.unit_price_cents * 0.01)::DECIMAL(12, 2) AS unit_price,
           (quantity::BIGINT * items.unit_price_cents * 0.01)::DECIMAL(20, 2) AS line_total,
           order_date, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           status AS order_status, region, currency, status = 'completed' AS is_revenue_recognized
    FROM items JOIN heads USING (run, order_id) JOIN stg_products USING (product_id)
    WHERE status NOT IN ('test', 'sample')
), earlier AS (
    SELECT * REPLACE (run + 1 AS run) FROM builds WHERE run < 4
), restated AS (
    SELECT order_date AS day, max(run)::INT AS last_run
    FROM ((FROM builds EXCEPT ALL FROM earlier) UNION ALL (FROM earlier EXCEPT ALL FROM builds))
    GROUP BY order_date
)
SELECT builds.* EXCLUDE (run), last_run,
       (sum(if(is_revenue_recognized, line_total, 0))
            OVER (PARTITION BY order_date, region, product_category))::DECIMAL(30, 2) AS report_revenue
FROM builds JOIN restated ON order_date IS NOT DISTINCT FROM day
WHERE run = 4

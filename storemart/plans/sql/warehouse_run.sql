-- uses: fct_orders, dim_customers, dim_products, rpt_daily_revenue
SELECT model, 'dev_analytics_' || layer AS schema_name,
       CASE WHEN layer = 'staging' THEN 'view'
            WHEN model = 'fct_orders' THEN 'incremental'
            ELSE 'table' END AS "materialized",
       row_count, amount::DECIMAL(30, 2) AS amount
FROM (
    SELECT 'stg_orders', 'staging', count(*), NULL FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'staging', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_order_items', 'staging', count(*), ifnull(sum(line_total), 0)
              FROM stg_order_items
    UNION ALL SELECT 'int_order_items_enriched', 'intermediate', count(*), ifnull(sum(line_total), 0)
              FROM int_order_items_enriched
    UNION ALL SELECT 'int_customer_orders', 'intermediate', count(*), ifnull(sum(total_revenue), 0)
              FROM int_customer_orders
    UNION ALL SELECT 'fct_orders', 'marts', count(*), ifnull(sum(total_amount), 0) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', 'marts', count(*), ifnull(sum(line_total), 0)
              FROM fct_order_items
    UNION ALL SELECT 'dim_customers', 'marts', count(*), ifnull(sum(total_revenue), 0)
              FROM dim_customers
    UNION ALL SELECT 'dim_products', 'marts', count(*), NULL FROM dim_products
    UNION ALL SELECT 'rpt_daily_revenue', 'reporting', count(*), ifnull(sum(total_revenue), 0)
              FROM rpt_daily_revenue
) AS published (model, layer, row_count, amount)

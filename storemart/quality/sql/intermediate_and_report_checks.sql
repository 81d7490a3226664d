-- uses: int_customer_orders, rpt_daily_revenue
WITH cells AS (
    SELECT 'int_order_items_enriched' AS table_name, *
    FROM (SELECT COLUMNS('_id$|line_total')::TEXT FROM int_order_items_enriched)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'int_customer_orders', * FROM (SELECT COLUMNS('_id$|^total_')::TEXT FROM int_customer_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'rpt_daily_revenue', * FROM (SELECT COLUMNS(*)::TEXT FROM rpt_daily_revenue)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), tallies AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT * REPLACE (ifnull(failures, 0)::BIGINT AS failures), if(failures > 0, 'fail', 'pass') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, sum(n) FILTER (cell IS NULL) AS failures
    FROM tallies GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(cell) FILTER (n > 1) FROM tallies
    WHERE column_name = if(table_name = 'int_customer_orders', 'customer_id', 'order_item_id')
    GROUP BY ALL)

-- uses: fct_orders, fct_order_items, code_lists, relationship_failures
WITH cells AS (
    SELECT 'fct_orders' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM fct_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fct_order_items', * FROM (SELECT COLUMNS(* EXCLUDE (currency))::TEXT FROM fct_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), tallies AS (
    SELECT *, table_name || '.' || column_name AS path, count(*) AS n FROM cells GROUP BY ALL
)
SELECT * REPLACE (ifnull(failures, 0)::BIGINT AS failures), if(failures > 0, 'fail', 'pass') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, sum(n) FILTER (cell IS NULL) AS failures
    FROM tallies GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(cell) FILTER (n > 1) FROM tallies
    WHERE path IN ('fct_orders.order_id', 'fct_order_items.order_item_id') GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values',
           count(*) FILTER (NOT list_contains(accepted, cell))
    FROM tallies JOIN code_lists USING (column_name)
    WHERE path <> 'fct_order_items.order_month' GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'relationships', sum(row_count)
    FROM (VALUES ('fct_orders', 'customer_id'), ('fct_order_items', 'customer_id'),
                 ('fct_order_items', 'order_id'), ('fct_order_items', 'product_id')
         ) AS foreign_keys (table_name, column_name)
    LEFT JOIN relationship_failures USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'fct_orders', 'order_date', 'no_future_dates', count(*)
    FROM fct_orders WHERE order_date > DATE '2026-03-31'
    UNION ALL
    SELECT 'fct_orders', 'total_amount', 'between', count(*) FROM fct_orders WHERE total_amount < 0)

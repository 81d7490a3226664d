-- uses: dim_customers, dim_products, code_lists
WITH cells AS (
    SELECT 'dim_customers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (avg_order_value, first_order_date, last_order_date,
                                    days_since_last_order, completed_orders, failed_orders))::TEXT
          FROM dim_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'dim_products', * FROM (SELECT COLUMNS(* EXCLUDE (last_order_date))::TEXT FROM dim_products)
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
    WHERE column_name IN ('customer_id', 'email', 'product_id') GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values',
           count(*) FILTER (NOT list_contains(accepted, cell))
    FROM tallies JOIN code_lists USING (column_name)
    WHERE column_name <> 'preferred_language' GROUP BY ALL)

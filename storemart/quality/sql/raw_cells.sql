-- Every value of the raw tables as text, beside the whole row that it stands in.
SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT, to_json(t) AS whole FROM raw_orders t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (whole)))
UNION ALL
SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::TEXT, to_json(t) AS whole FROM raw_order_items t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (whole)))
UNION ALL
SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::TEXT, to_json(t) AS whole FROM raw_customers t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (whole)))
UNION ALL
SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::TEXT, to_json(t) AS whole FROM raw_products t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (whole)))

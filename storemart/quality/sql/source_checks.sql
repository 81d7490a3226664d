-- uses: raw_cells, raw_keys, code_lists, duplicate_key_report
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, count(*) - count(cell) AS failures
    FROM raw_cells GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(key_value)
    FROM raw_keys LEFT JOIN duplicate_key_report USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values',
           count(DISTINCT cell) FILTER (NOT list_contains(accepted, cell))
    FROM raw_cells JOIN code_lists USING (column_name) GROUP BY ALL)

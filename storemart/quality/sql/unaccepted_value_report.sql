-- uses: raw_cells, code_lists
SELECT table_name, column_name, cell AS raw_value, count(*) AS row_count,
       trim(CASE column_name WHEN 'country' THEN upper(cell) WHEN 'category' THEN cell
                             ELSE lower(cell) END, ' ') AS staged_value,
       CASE WHEN list_contains(accepted, staged_value) THEN 'repaired'
            WHEN column_name = 'status' AND staged_value IN ('test', 'sample') THEN 'dropped'
            ELSE 'passed_on' END AS effect
FROM raw_cells JOIN code_lists USING (column_name)
WHERE NOT list_contains(accepted, cell)
GROUP BY table_name, column_name, cell, accepted

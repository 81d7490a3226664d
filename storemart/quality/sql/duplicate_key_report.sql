-- uses: raw_cells, raw_keys
SELECT table_name, column_name, cell AS key_value, count(*) AS occurrences,
       count(DISTINCT whole) AS variants, if(variants = 1, 'copies', 'conflict') AS kind
FROM raw_cells JOIN raw_keys USING (table_name, column_name)
WHERE cell IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1

-- uses: raw_cells
WITH counted AS (
    SELECT table_name, column_name, count(*) AS row_count,
           count(*) OVER (PARTITION BY table_name)::INT AS column_count,
           count(*) - count(cell) AS null_count
    FROM raw_cells GROUP BY 1, 2
)
SELECT *, (round_even(10000 * null_count / row_count, 0) / 100)::DECIMAL(12, 2) AS null_rate_pct,
       row_number() OVER (
           PARTITION BY table_name ORDER BY null_count DESC, column_name)::INT AS sort_order
FROM counted WHERE null_count > 0

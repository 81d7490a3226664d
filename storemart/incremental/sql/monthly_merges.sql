-- The order fact after the four merges, once for each look-back period.
-- uses: monthly_sources
WITH RECURSIVE fact AS (
    SELECT 1 AS after_run, unnest([0, 30]) AS lookback, * FROM monthly_sources WHERE last_run = 1
    UNION ALL (
        WITH windows AS (
            SELECT max(after_run) + 1 AS run, lookback,
                   ifnull(max(order_date) - lookback, DATE '2024-01-01') AS first_date
            FROM fact GROUP BY lookback)
        SELECT * FROM (
            SELECT * REPLACE (after_run + 1 AS after_run) FROM fact
            UNION ALL
            SELECT run, lookback, monthly_sources.*
            FROM monthly_sources JOIN windows ON last_run = run AND order_date >= first_date)
        WHERE after_run <= 4
        QUALIFY last_run = max(last_run) OVER (PARTITION BY lookback, order_id)))
SELECT * EXCLUDE (after_run) FROM fact WHERE after_run = 4

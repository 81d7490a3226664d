-- uses: monthly_merges
SELECT * EXCLUDE (lookback) FROM monthly_merges WHERE lookback = 0

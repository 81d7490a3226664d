-- uses: good_batch_files
SELECT time_bucket(INTERVAL 5 MINUTE, earlier) + INTERVAL 5 MINUTE AS gap_start,
       time_bucket(INTERVAL 5 MINUTE, batch_timestamp) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 5 AS missed_batches,
       earlier AS last_batch_before, batch_timestamp AS first_batch_after
FROM (SELECT batch_timestamp, lag(batch_timestamp) OVER (ORDER BY batch_timestamp) AS earlier
      FROM good_batch_files)
WHERE missed_batches > 0

WITH outcomes AS (
    SELECT entry.unique_id, run_id, finished_at,
           count(*) FILTER (entry.status = 'fail') > 0 AS failed,
           count(*) FILTER (entry.status = 'pass') > 0 AND NOT failed AS passed
    FROM (SELECT run_id, finished_at, unnest(results) AS entry FROM check_runs)
    WHERE entry.unique_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT unique_id, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       100 * failed_runs / runs AS failed_pct,
       max(finished_at) FILTER (passed) AS last_passed_at,
       max(finished_at) FILTER (failed) AS last_failed_at,
       failed_runs > 0 AND (last_passed_at IS NULL OR last_failed_at >= last_passed_at) AS is_failing
FROM outcomes GROUP BY unique_id

SELECT run_id, finished_at, count(e.run_id) AS total,
       count(*) FILTER (entry.status = 'pass') AS passed,
       count(*) FILTER (entry.status = 'fail') AS failed,
       100 * passed / nullif(total, 0) AS pass_pct,
       ifnull(string_agg(DISTINCT entry.unique_id, ',' ORDER BY entry.unique_id)
              FILTER (entry.status = 'fail'), '') AS failed_checks
FROM check_runs LEFT JOIN (SELECT run_id, unnest(results) AS entry FROM check_runs) AS e USING (run_id)
GROUP BY 1, 2

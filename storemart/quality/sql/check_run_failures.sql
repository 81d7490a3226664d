SELECT run_id, finished_at, entry.unique_id, entry.status, entry.message
FROM (SELECT run_id, finished_at, unnest(results) AS entry FROM check_runs)
WHERE entry.status = 'fail'

SELECT CASE WHEN run_month IS NULL THEN 'all' WHEN client_id IS NULL THEN 'month'
            WHEN dest_file_id IS NULL THEN 'client' ELSE 'file_type' END AS grain,
       run_month, client_id, dest_file_id, count(*) AS runs, count(*) FILTER (status = 200) AS successes,
       count(DISTINCT settings_id) AS feeds, successes / runs AS success_rate
FROM (SELECT *, date_trunc('month', entry_date)::DATE AS run_month FROM run_log)
GROUP BY ROLLUP (run_month, client_id, dest_file_id)
HAVING count(*) > 0

WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY settings_id, rec_file_name ORDER BY entry_date, etl_id) AS place
    FROM run_log
    WHERE exec_method = 'File'
)
SELECT settings_id, rec_file_name, count(*) AS runs,
       min(entry_date) FILTER (status = 200) AS first_success_at,
       coalesce(min(place) FILTER (status = 200) - 1, count(*)) AS runs_before,
       coalesce(count(*) - min(place) FILTER (status = 200), 0) AS runs_after,
       arg_max(status, place) AS last_status
FROM ordered
GROUP BY settings_id, rec_file_name
HAVING count(*) > 1

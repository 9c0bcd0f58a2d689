WITH marked AS (
    SELECT *, entry_date > lag(entry_date) OVER (PARTITION BY client_id ORDER BY entry_date, etl_id)
                           + INTERVAL 30 MINUTE AS starts_anew
    FROM run_log
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY client_id ORDER BY entry_date, etl_id) AS session_no
    FROM marked
)
SELECT client_id, min(entry_date) AS started_at, max(entry_date) AS ended_at, count(*) AS runs,
       count(*) FILTER (status <> 200) AS failures, last(status ORDER BY entry_date, etl_id) AS last_status
FROM numbered
GROUP BY client_id, session_no

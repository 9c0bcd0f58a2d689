WITH counted AS (
    SELECT s.scheduler_id, s.active AS flag,
           (SELECT count(*) FROM config_edits e
            WHERE e.edit_type = 'toggle_schedule' AND e.scheduler_id = s.scheduler_id) AS toggles
    FROM run_schedules s
    WHERE NOT EXISTS (SELECT 1 FROM config_edits e
                      WHERE e.edit_type = 'delete_schedule' AND e.scheduler_id = s.scheduler_id)
)
SELECT scheduler_id,
       CASE WHEN toggles = 0 THEN flag
            WHEN toggles % 2 = 1 THEN CASE flag WHEN 'Y' THEN 'N' ELSE 'Y' END
            ELSE CASE flag WHEN 'Y' THEN 'Y' ELSE 'N' END END AS active,
       toggles
FROM counted

WITH waiting AS (
    SELECT r.scheduler_id, s.settings_id, max(l.entry_date) AS last_run_at,
           max(l.entry_date) FILTER (l.status = 200) AS last_success_at,
           epoch_us(TIMESTAMP '2024-12-01') - epoch_us(greatest(r.date_from, last_success_at)) AS microseconds
    FROM run_schedules r
    JOIN extract_settings s
      ON regexp_full_match(r.file_name_start, '[0-9]+') AND TRY_CAST(r.file_name_start AS BIGINT) = s.settings_id
    LEFT JOIN run_log l ON l.settings_id = s.settings_id AND l.entry_date <= TIMESTAMP '2024-12-01'
    WHERE r.active = 'Y' AND r.date_from <= TIMESTAMP '2024-12-01'
    GROUP BY r.scheduler_id, s.settings_id, r.date_from
)
SELECT scheduler_id, settings_id, last_run_at, last_success_at,
       (waiting.microseconds // 86400000000)::INTEGER AS days_waiting
FROM waiting
WHERE waiting.microseconds > 35 * 86400000000

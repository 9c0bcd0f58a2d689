WITH deleted AS (
    SELECT client_id FROM config_edits WHERE edit_type = 'delete_client' AND client_id IS NOT NULL
), their_settings AS (
    SELECT settings_id FROM extract_settings WHERE client_id IN (FROM deleted)
)
SELECT 'erp_clients' AS table_name, client_id AS kept_id FROM erp_clients WHERE client_id NOT IN (FROM deleted)
UNION ALL
SELECT 'extract_settings', settings_id FROM extract_settings WHERE client_id NOT IN (FROM deleted)
UNION ALL
SELECT 'column_mappings', detail_id FROM column_mappings WHERE settings_id NOT IN (FROM their_settings)
UNION ALL
SELECT 'run_schedules', scheduler_id
FROM run_schedules
WHERE client_id NOT IN (FROM deleted)
  AND NOT EXISTS (SELECT 1 FROM their_settings
                  WHERE regexp_full_match(file_name_start, '[0-9]+') AND TRY_CAST(file_name_start AS BIGINT) = settings_id)

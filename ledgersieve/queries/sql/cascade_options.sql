WITH offered AS (
    SELECT client_id, 'erp' AS option_kind, NULL::BIGINT AS erp_id, s.erp_id AS option_id, settings_id
    FROM extract_settings s
    UNION ALL
    SELECT client_id, 'tool', erp_id, tool_id, settings_id FROM extract_settings
    UNION ALL
    SELECT client_id, 'file_type', erp_id, dest_file_id, settings_id FROM extract_settings
)
SELECT client_id, option_kind, erp_id, option_id, code_name AS option_name, min(settings_id) AS settings_id
FROM offered JOIN master_codes ON code_id = option_id AND kind = option_kind
GROUP BY ALL

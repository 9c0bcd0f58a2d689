SELECT 'file_type' AS entity, code_id AS parent_id, code_name AS parent_name
FROM master_codes
WHERE kind = 'file_type' AND code_id NOT IN (SELECT dest_file_id FROM rulesets)
UNION ALL
SELECT 'ruleset', ruleset_id, ruleset_name
FROM rulesets
WHERE ruleset_id NOT IN (SELECT ruleset_id FROM extract_settings)

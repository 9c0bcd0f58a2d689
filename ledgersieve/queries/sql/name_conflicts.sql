SELECT e.edit_id, 'client' AS entity, e.client_short AS wanted, min(c.client_id) AS holder_id
FROM config_edits e JOIN erp_clients c ON c.client_short = e.client_short AND c.client_id IS DISTINCT FROM e.client_id
WHERE e.edit_type = 'save_client'
GROUP BY e.edit_id, e.client_short
UNION ALL
SELECT e.edit_id, 'ruleset', e.new_name, min(r.ruleset_id)
FROM config_edits e JOIN rulesets r ON r.ruleset_name = e.new_name AND r.ruleset_id IS DISTINCT FROM e.ruleset_id
WHERE e.edit_type = 'save_ruleset'
GROUP BY e.edit_id, e.new_name

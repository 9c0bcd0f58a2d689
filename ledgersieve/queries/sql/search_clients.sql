SELECT c.client_id, e.code_id AS erp_id, t.code_id AS tool_id, c.client_name, c.client_short,
       e.code_name AS erp_name, t.code_name AS tool_name
FROM erp_clients c
LEFT JOIN master_codes e ON e.kind = 'erp' AND list_contains(c.erp_ids, e.code_id)
LEFT JOIN master_codes t ON t.kind = 'tool' AND list_contains(c.tool_ids, t.code_id)
WHERE regexp_matches(concat_ws(' ', c.client_name, c.client_short, e.code_name, t.code_name), '[Ll][Ee][Dd][Gg][Ee][Rr]')

SELECT client_id, kind AS link_kind, code_id AS link_id, code_name AS link_name
FROM erp_clients
JOIN master_codes
  ON kind = 'erp' AND list_contains(erp_ids, code_id) OR kind = 'tool' AND list_contains(tool_ids, code_id)

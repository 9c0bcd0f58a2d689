SELECT client_id, (row_number() OVER (ORDER BY client_id) - 1) // 5 + 1 AS page_no, client_name, client_short,
       client_email, (SELECT count(*) FROM extract_settings s WHERE s.client_id = c.client_id) AS settings_count
FROM erp_clients c

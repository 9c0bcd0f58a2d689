WITH paged AS (
    SELECT etl_id, rec_file_name, status, row_number() OVER (ORDER BY etl_id DESC) - 1 AS place,
           place // 20 + 1 AS page_no, (count(*) OVER () + 19) // 20 AS page_count
    FROM run_log
), requests(requested, wanted) AS (
    VALUES ('1', 1), ('7', 7), ('abc', 1), ('0', 0), ('999999999', 999999999)
)
SELECT requested, (place % 20 + 1)::INTEGER AS line_no, page_no, page_count, etl_id, rec_file_name, status
FROM paged JOIN requests ON page_no = CASE WHEN wanted BETWEEN 1 AND page_count THEN wanted ELSE page_count END

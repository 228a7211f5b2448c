-- Columns: column_name string, column_no int, data_type string, null_rows bigint, max_bytes int,
--          whole_digits int, type_name string, data_length int, type_length string
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM claim_fact)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT column_name, column_no, data_type,
       count(name) FILTER (coalesce(text, '') = '') AS null_rows,
       max(strlen(nullif(text, ''))::INTEGER) FILTER (data_type = 'string') AS max_bytes,
       max(length(regexp_extract(text, '^-?0*([0-9]*)', 1))::INTEGER)
           FILTER (regexp_matches(data_type, 'bigint|decimal')) AS whole_digits,
       CASE data_type WHEN 'string' THEN 'VARCHAR2' WHEN 'timestamp_ntz' THEN 'DATE'
                      ELSE 'NUMBER' END AS type_name,
       CASE type_name WHEN 'NUMBER' THEN 22 WHEN 'DATE' THEN 7
                      ELSE coalesce(max_bytes, 1) END AS data_length,
       type_name || if(type_name = 'DATE', '', '(' || data_length || ')') AS type_length
FROM (
    VALUES ('srg_key', 1, 'bigint'), ('claim_no', 2, 'bigint'), ('employee_id', 3, 'bigint'),
           ('amount', 4, 'decimal(12,2)'), ('claim_state', 5, 'string'),
           ('spent_on', 6, 'timestamp_ntz'), ('paid_at', 7, 'timestamp_ntz')
) declared(column_name, column_no, data_type)
LEFT JOIN cells ON name = column_name
GROUP BY column_name, column_no, data_type

-- Columns: table_name string, column_name string, filled_rows bigint, numeric_rows bigint,
--          new_type string, new_size string
-- The outer joins give a table without rows one row of nulls.
WITH cells AS (
    SELECT 'time_entries' AS table_name,
           unnest(['activity', 'note']) AS column_name,
           unnest([activity, note]) AS text
    FROM (SELECT 1) LEFT JOIN time_entries ON true
    UNION ALL
    SELECT 'expense_claims' AS table_name,
           unnest(['category', 'claimed_text', 'claim_state', 'memo']) AS column_name,
           unnest([category, claimed_text, claim_state, memo]) AS text
    FROM (SELECT 1) LEFT JOIN expense_claims ON true
    UNION ALL
    SELECT 'staff_snapshots' AS table_name,
           unnest(['full_name', 'job_title', 'grade_text']) AS column_name,
           unnest([full_name, job_title, grade_text]) AS text
    FROM (SELECT 1) LEFT JOIN staff_snapshots ON true
), numbers AS (
    SELECT *, if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'), text, NULL)
        AS number
    FROM cells
), measured AS (
    SELECT table_name, column_name,
           count(nullif(text, '')) AS filled_rows, count(number) AS numeric_rows,
           max(length(regexp_extract(number, '\.([0-9]*[1-9])', 1))) AS s,
           greatest(s + max(length(regexp_extract(number, '^ *[+-]?0*([0-9]*)', 1))), 1) AS p,
           greatest(max(strlen(text)), 1) AS bytes
    FROM numbers
    GROUP BY 1, 2
)
SELECT table_name, column_name, filled_rows, numeric_rows,
       if(filled_rows > 0 AND filled_rows = numeric_rows AND p <= 38, 'NUMBER', 'VARCHAR2')
           AS new_type,
       if(new_type = 'NUMBER', p || ',' || s, bytes::VARCHAR) AS new_size
FROM measured

-- Columns: emp_text string, salary_text string, fte_text string, seen_text string
SELECT emp_id::VARCHAR AS emp_text,
       regexp_replace(regexp_replace(salary::VARCHAR, '\.?0*$', ''), '^(-?)0\.', '\1.')
           AS salary_text,
       regexp_replace(regexp_replace(ten_places::VARCHAR, '\.?0*$', ''), '^(-?)0\.', '\1.')
           AS fte_text,
       upper(strftime(seen_at, '%d-%b-%y')) AS seen_text
FROM (SELECT *, try_cast(fte::VARCHAR AS DECIMAL(38, 10)) AS ten_places FROM staff_snapshots)

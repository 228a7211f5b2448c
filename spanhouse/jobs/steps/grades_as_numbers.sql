-- Columns: emp_id bigint, grade decimal(22,0)
SELECT emp_id, trim(nullif(grade_text, ''))::DECIMAL(22, 0) AS grade FROM staff_snapshots

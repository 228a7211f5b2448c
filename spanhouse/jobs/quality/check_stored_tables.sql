-- Columns: table_name string, rule string, faulty_rows bigint
WITH days AS (
    SELECT *, try_strptime(full_date_arabic, '%d/%m/%Y')::DATE AS day
    FROM stored_dates
    WHERE regexp_full_match(full_date_arabic, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND day >= DATE '0001-01-01'
)
SELECT 'claim_fact' AS table_name, 'surplus_copy' AS rule,
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (srg_key)))) AS faulty_rows
FROM claim_fact
UNION ALL
SELECT 'claim_fact', 'missing_day', count(*)
FROM claim_fact
WHERE (spent_on IS NOT NULL AND spent_on::DATE NOT IN (SELECT day FROM days))
   OR (paid_at IS NOT NULL AND paid_at::DATE NOT IN (SELECT day FROM days))
UNION ALL
SELECT 'roster_dim', 'surplus_copy', count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (srg_key))))
FROM roster_dim
UNION ALL
SELECT 'roster_dim', 'never_valid', count(*) - count(*) FILTER (start_date <= end_date)
FROM roster_dim
UNION ALL
SELECT 'stored_dates', 'surplus_copy', count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (srg_key))))
FROM stored_dates
UNION ALL
SELECT 'stored_dates', 'not_a_day', count(*) - (SELECT count(*) FROM days)
FROM stored_dates
UNION ALL
SELECT 'stored_dates', 'wrong_attributes', count(*)
FROM days
WHERE [day_short, month_num, month_name, month_short, year, day_of_week] IS DISTINCT FROM [
    upper(strftime(day, '%a')), strftime(day, '%m'), rpad(upper(monthname(day)), 9, ' '),
    upper(strftime(day, '%b')), strftime(day, '%Y'), (dayofweek(day) + 1)::VARCHAR
]

-- Columns: calendar_day date
SELECT DISTINCT moment::DATE AS calendar_day
FROM (SELECT unnest([spent_on, filed_at, paid_at]) AS moment FROM expense_claims)
WHERE moment IS NOT NULL

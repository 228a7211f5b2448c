-- Columns: calendar_day date
WITH days AS (
    SELECT DISTINCT moment::DATE AS day
    FROM (SELECT unnest([spent_on, filed_at, paid_at]) AS moment FROM expense_claims)
    WHERE moment IS NOT NULL
)
SELECT day AS calendar_day
FROM days
ANTI JOIN stored_dates ON full_date_arabic = strftime(day, '%d/%m/%Y')

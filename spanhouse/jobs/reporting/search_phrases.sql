-- Columns: search_no int, claim_id bigint, category string, claim_state string, memo string
WITH searches(search_no, terms) AS (
    VALUES (1, ['audit trail', 'paid']), (2, ['café lease', 'second pass']), (3, ['plan on site']),
           (4, ['meals', '5 06:00'])
)
SELECT search_no, claim_id, category, claim_state, memo
FROM (SELECT *, lower(concat_ws('|', *COLUMNS(*))) AS shown FROM expense_claims), searches
WHERE list_bool_and([contains(shown, term) FOR term IN terms])

-- Columns: row_no bigint, srg_key bigint, claim_no bigint, employee_id bigint,
--          amount decimal(12,2), claim_state string, spent_on timestamp_ntz, paid_at timestamp_ntz,
--          page_no bigint, page_count bigint
SELECT row_number() OVER (ORDER BY employee_id NULLS FIRST, spent_on DESC NULLS LAST, srg_key)
           AS row_no,
       *,
       ceil(ceil(count(*) OVER () / 10) / 2)::BIGINT AS page_no,
       ceil(count(*) OVER () / 10)::BIGINT AS page_count
FROM claim_fact
QUALIFY row_no BETWEEN 10 * page_no - 9 AND 10 * page_no

-- Columns: srg_key bigint, full_date_arabic string, day_short string, month_num string,
--          month_name string, month_short string, year string, day_of_week string
SELECT srg_key, nullif(COLUMNS(* EXCLUDE (srg_key)), '') FROM stored_dates

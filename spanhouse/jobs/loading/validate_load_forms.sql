-- Columns: form_no bigint, problem string
WITH entries AS (
    SELECT form_no, source_table, coalesce(fact_box = 'Fact', false) AS is_fact,
           unnest(picked_columns) AS picked, unnest(new_names) AS name,
           unnest(new_types) AS type, unnest(new_sizes) AS size
    FROM load_forms
), judged AS (
    SELECT entries.*, data_type,
           try_cast(split_part(size, ',', 1) AS DOUBLE) AS digits,
           coalesce(try_cast(split_part(size, ',', 2) AS DOUBLE), 0) AS places,
           CASE type
               WHEN 'NUMBER' THEN regexp_full_match(size, '[0-9]+(,[0-9]+)?')
                   AND digits BETWEEN 1 AND 38 AND places <= digits
               WHEN 'VARCHAR2' THEN regexp_full_match(size, '[0-9]+') AND digits BETWEEN 1 AND 4000
               ELSE true
           END AS size_is_possible,
           if(is_fact OR type <> 'DATE', lower(name), NULL) AS kept_name
    FROM entries
    LEFT JOIN source_columns
        ON upper(table_name) = upper(source_table) AND upper(column_name) = upper(picked)
), faults AS (
    SELECT form_no,
           bool_or(picked IS NULL OR name IS NULL OR type IS NULL OR size IS NULL) AS uneven,
           bool_or(data_type IS NULL) AS unknown_source,
           bool_or(NOT regexp_full_match(name, '[A-Za-z][A-Za-z0-9_]*')) AS bad_name,
           bool_or(type NOT IN ('NUMBER', 'VARCHAR2', data_type)
                   OR (data_type = 'DATE' AND type = 'NUMBER')) AS bad_type,
           bool_or(NOT size_is_possible) AS bad_size,
           NOT is_fact AND (count_if(type = 'DATE') <> 1 OR count(*) = 1) AS bad_dimension,
           count(DISTINCT kept_name) < count(kept_name)
               OR bool_or(kept_name = 'srg_key')
               OR bool_or(NOT is_fact AND kept_name IN ('start_date', 'end_date')) AS repeated_name
    FROM judged
    GROUP BY form_no, is_fact
)
SELECT form_no,
       CASE WHEN uneven IS NULL OR uneven THEN 'uneven_lists'
            WHEN unknown_source THEN 'unknown_source'
            WHEN bad_name OR NOT regexp_full_match(target_table, '[A-Za-z][A-Za-z0-9_]*')
                THEN 'bad_name'
            WHEN bad_type THEN 'bad_type'
            WHEN bad_size THEN 'bad_size'
            WHEN bad_dimension THEN 'bad_dimension'
            WHEN repeated_name THEN 'repeated_name'
       END AS problem
FROM load_forms
LEFT JOIN faults USING (form_no)

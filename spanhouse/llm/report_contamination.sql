-- Columns: doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,
--          contaminated boolean, n_near_items bigint
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
    WHERE NOT is_item
), windows AS (
    SELECT id AS item_id, words[start:start + 9] AS wanted
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) starts(start)
    WHERE is_item
), matches AS (
    -- Follow each window through a document word by word, skipping at most two words in all.
    WITH RECURSIVE walks AS (
        SELECT doc_id, item_id, wanted, place AS start, 1 AS found, 0 AS skipped
        FROM windows JOIN placed ON word = wanted[1]
        UNION ALL
        SELECT w.doc_id, item_id, wanted, start, found + 1, total
        FROM (SELECT *, unnest(generate_series(skipped, 2)) AS total FROM walks) w
        JOIN placed p
            ON p.doc_id = w.doc_id AND place = start + found + total AND word = wanted[found + 1]
    )
    FROM walks WHERE found = len(wanted)
), hits AS (
    SELECT doc_id, count(DISTINCT start + step) FILTER (skipped = 0) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR) FILTER (skipped = 0)) AS items,
           count(DISTINCT item_id) AS all_items
    FROM matches, unnest(range(found)) steps(step)
    GROUP BY 1
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_items > 0 AS contaminated, coalesce(all_items, 0) - n_items AS n_near_items
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item

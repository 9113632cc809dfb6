WITH texts AS (
    SELECT 'document' AS origin, doc_id AS id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM documents
    UNION ALL
    SELECT 'item', item_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') FROM benchmark
), shingles AS (
    SELECT DISTINCT origin, id, unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM texts
), item_shingles AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE origin = 'item'
), contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN item_shingles USING (shingle)
    WHERE origin = 'document'
    GROUP BY id, item_id, size
    HAVING share >= 0.8
)
SELECT doc_id,
       count(item_id) > 0 AS contaminated,
       count(item_id) AS n_items,
       coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id

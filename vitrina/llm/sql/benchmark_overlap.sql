WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS length,
           unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - length + 1)) AS start,
           unnest([words[i:i + length - 1] FOR i IN generate_series(1, len(words) - length + 1)]) AS run
    FROM texts, (SELECT DISTINCT length FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE texts.doc_id IS NOT NULL

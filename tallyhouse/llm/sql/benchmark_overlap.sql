WITH texts AS (
    SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL
    SELECT false, NULL, doc_id, text FROM documents
), worded AS (
    SELECT is_item, item_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, item_id, doc_id, row_no, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS row_no FROM worded)
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), phrases AS (
    SELECT item_id, run, len(run) AS width
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT d.doc_id, p.item_id, unnest(range(d.place, d.place + p.width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM phrases)) AS width FROM runs) d
    JOIN phrases p ON p.run = d.run[1:d.width]
    WHERE NOT d.is_item
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE NOT is_item

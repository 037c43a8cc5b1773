WITH worded AS (
    SELECT doc_id, item_id::TEXT AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
size AS (
    SELECT DISTINCT least(10, len(words)) AS size
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
),
passage AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)])
            AS passage
    FROM worded JOIN size ON item_id IS NULL OR size = least(10, len(words))
),
hit AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.size)) AS word_no
    FROM passage d JOIN passage i USING (passage)
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT hit.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hit.item_id, ',' ORDER BY hit.item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM worded LEFT JOIN hit USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, len(words)

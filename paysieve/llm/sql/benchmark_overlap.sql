-- uses: folded_documents
WITH items AS (
    SELECT
        coalesce(item_id::VARCHAR, '') AS item,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
),
windows AS (
    SELECT
        item,
        width,
        unnest([
            array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
        ]) AS passage
    FROM items
),
places AS (
    SELECT doc_id, first, list(word) OVER (
        PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS first, unnest(words) AS word
        FROM folded_documents
    )
),
passages AS (
    SELECT doc_id, first, array_to_string(ahead[:width], ' ') AS passage
    FROM places, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, item, unnest(range(first, first + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM folded_documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

-- uses: folded_documents
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(spaced_words) AS n, unnest(range(n)) AS place, unnest(spaced_words) word
        FROM folded_documents
    )
    QUALIFY place <= greatest(n - 5, 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY a, b
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles

WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, e' \t\r') AS bare
    FROM documents, unnest(string_split(text, e'\n')) WITH ORDINALITY AS split(line, place)
),
boilerplate AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, e'\n' ORDER BY place) FILTER (b.bare IS NULL), '') AS text,
        count(b.bare) AS lines_removed
    FROM lines LEFT JOIN boilerplate b ON b.bare = lines.bare
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)

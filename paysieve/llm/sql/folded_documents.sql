-- Each text with A-Z in lower case, and its words by either way of finding them.
SELECT
    doc_id,
    regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS spaced_words,
    regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
FROM (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded
    FROM documents
)

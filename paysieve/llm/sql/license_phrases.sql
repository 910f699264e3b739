-- uses: folded_documents
WITH phrases(phrase, label) AS (
    VALUES
        (['under', 'the', 'mit', 'license'], 'mit'),
        (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')
),
places AS (
    SELECT
        doc_id,
        label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS word
    FROM folded_documents JOIN phrases ON list_has_all(words, phrase)
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(word) AS n_base,
    min(word) AS first_word,
    max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM folded_documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words

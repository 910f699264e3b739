-- uses: folded_documents
WITH crc_steps AS (
    -- CRC-32 bit by bit, with the reversed polynomial 0xEDB88320.
    SELECT doc_id, spaced_words, list_reduce(
        flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)]
                 FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
        4294967295
    ) AS register
    FROM folded_documents
),
tokens AS (
    SELECT
        doc_id,
        xor(register, 4294967295) % 7 = 2 AS held_out,
        unnest(list_append(spaced_words, ' end')) AS token
    FROM crc_steps
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n

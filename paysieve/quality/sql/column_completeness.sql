-- uses: labelled_rows
WITH filled AS (
    SELECT 'raw' AS stage, COLUMNS(* EXCLUDE (batch_id, row_seq)) IS NOT NULL AS "\0"
    FROM raw_transactions
    UNION ALL BY NAME
    SELECT
        unnest(if(suspicion_reason IS NULL, ['clean'], ['clean', 'suspicious'])) AS stage,
        COLUMNS(* EXCLUDE (batch_id, row_seq, suspicion_reason)) IS NOT NULL AS "\0"
    FROM labelled_rows
),
cells AS (
    SELECT * FROM filled UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
)
SELECT
    stage,
    column_name,
    count(is_filled) AS total_rows,
    count(*) FILTER (is_filled) AS non_null_rows,
    count(*) FILTER (NOT is_filled) AS null_rows
FROM (
    SELECT unnest(['raw', 'clean', 'suspicious']) AS stage, column_name
    FROM information_schema.columns
    WHERE table_name = 'raw_transactions' AND column_name NOT IN ('batch_id', 'row_seq')
)
LEFT JOIN cells USING (stage, column_name)
GROUP BY stage, column_name

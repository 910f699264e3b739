-- uses: labelled_rows
SELECT
    stage,
    batch_id,
    row_number() OVER (PARTITION BY stage, batch_id ORDER BY row_seq)::INT AS position,
    * EXCLUDE (stage, batch_id)
FROM (
    SELECT
        'suspicious' AS stage, batch_id, row_seq, transaction_id, amount, currency, status,
        suspicion_reason
    FROM labelled_rows
    WHERE suspicion_reason IS NOT NULL
    UNION ALL
    SELECT 'clean', batch_id, row_seq, transaction_id, amount, currency, status, NULL
    FROM labelled_rows
    UNION ALL
    SELECT 'raw', batch_id, row_seq, transaction_id, amount, currency, status, NULL
    FROM raw_transactions
)
QUALIFY position <= 5

-- uses: labelled_rows
SELECT
    batch_id, row_seq, 'suspicious_transactions' AS topic, transaction_id, amount, "timestamp",
    suspicion_reason
FROM labelled_rows
WHERE suspicion_reason IS NOT NULL

-- uses: first_in_batch
SELECT
    batch_id, row_seq, kept.transaction_id, kept.amount, raw."timestamp",
    'bad_timestamp' AS quarantine_reason
FROM first_in_batch AS kept
JOIN raw_transactions AS raw USING (batch_id, row_seq)
WHERE bad_timestamp

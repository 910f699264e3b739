-- uses: land_raw_zone as raw_transactions, first_in_batch, labelled_rows, loadable_rows, fact_rows
SELECT
    batch_id,
    row_seq,
    raw.transaction_id,
    CASE
        WHEN kept.row_seq IS NULL THEN 'duplicate'
        WHEN kept.bad_timestamp THEN 'bad_timestamp'
        WHEN labelled.suspicion_reason IS NOT NULL THEN 'suspicious'
        WHEN loadable.row_seq IS NULL THEN 'rejected'
        WHEN facts.row_seq IS NULL THEN 'already_loaded'
        ELSE 'loaded'
    END AS fate
FROM raw_transactions AS raw
LEFT JOIN first_in_batch AS kept USING (batch_id, row_seq)
LEFT JOIN labelled_rows AS labelled USING (batch_id, row_seq)
LEFT JOIN loadable_rows AS loadable USING (batch_id, row_seq)
LEFT JOIN fact_rows AS facts USING (batch_id, row_seq)

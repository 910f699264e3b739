-- uses: labelled_rows
SELECT
    batch_id, row_seq, transaction_id, user_id, merchant_id, amount, status, attempt_number,
    is_international, suspicion_reason
FROM labelled_rows

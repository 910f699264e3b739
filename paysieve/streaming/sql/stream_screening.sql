-- uses: screen_batches
SELECT
    batch_id, row_seq, zone, transaction_id, user_id, amount, status, "timestamp", suspicion_reason
FROM screen_batches

-- uses: clean_transactions
SELECT
    transaction_id,
    last(status ORDER BY batch_id) AS status,
    last(amount ORDER BY batch_id) AS amount,
    last(settlement_date ORDER BY batch_id) AS settlement_date,
    max(batch_id) AS last_batch,
    first(status ORDER BY batch_id) AS first_status,
    min(batch_id) AS first_batch
FROM clean_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id

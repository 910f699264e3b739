-- uses: dedup_payments
SELECT
    transaction_id,
    lag(transaction_id) OVER charges AS previous_id,
    user_id,
    merchant_id,
    amount,
    date_diff('second', lag("timestamp") OVER charges, "timestamp") AS gap_seconds
FROM dedup_payments
WHERE status = 'approved' AND user_id IS NOT NULL AND merchant_id IS NOT NULL
WINDOW charges AS (
    PARTITION BY user_id, merchant_id, amount, currency ORDER BY "timestamp", transaction_id
)
QUALIFY gap_seconds <= 60

-- uses: dedup_payments
SELECT
    transaction_id,
    user_id,
    country,
    lag(transaction_id) OVER history AS previous_id,
    lag(country) OVER history AS previous_country,
    date_diff('second', lag("timestamp") OVER history, "timestamp") AS gap_seconds
FROM dedup_payments
WHERE user_id IS NOT NULL AND country IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
QUALIFY previous_country <> country AND gap_seconds <= 3600

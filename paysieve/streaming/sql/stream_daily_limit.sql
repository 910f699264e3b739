-- uses: dedup_payments
SELECT
    user_id,
    day,
    transaction_limit_daily AS daily_limit,
    count(*) AS payments,
    sum(amount)::DECIMAL(22, 2) AS total_amount,
    first(transaction_id ORDER BY "timestamp", transaction_id)
        FILTER (running > transaction_limit_daily) AS crossing_id
FROM (
    SELECT
        *,
        "timestamp"::DATE AS day,
        sum(amount) OVER (PARTITION BY user_id, day ORDER BY "timestamp", transaction_id) AS running
    FROM dedup_payments
    WHERE status = 'approved'
)
JOIN user_accounts USING (user_id)
GROUP BY user_id, day, transaction_limit_daily
HAVING total_amount > transaction_limit_daily

-- uses: dedup_payments
SELECT
    transaction_id,
    user_id,
    "timestamp",
    count(*) OVER burst AS burst_payments,
    (sum(amount) OVER burst)::DECIMAL(22, 2) AS burst_amount
FROM dedup_payments
WHERE user_id IS NOT NULL
WINDOW burst AS (
    PARTITION BY user_id ORDER BY "timestamp"
    RANGE BETWEEN INTERVAL 59 SECONDS PRECEDING AND CURRENT ROW
)
QUALIFY burst_payments > 5

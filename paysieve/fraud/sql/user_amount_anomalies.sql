-- uses: dedup_payments
SELECT
    transaction_id,
    user_id,
    amount,
    count(*) OVER history AS history_payments,
    avg(amount) OVER history AS history_mean,
    (amount - history_mean) / nullif(stddev_samp(amount) OVER history, 0) AS z_score
FROM dedup_payments
WHERE user_id IS NOT NULL
WINDOW history AS (
    PARTITION BY user_id, currency ORDER BY "timestamp"
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY history_payments >= 5
    AND min(amount) OVER history < max(amount) OVER history
    AND z_score > 4

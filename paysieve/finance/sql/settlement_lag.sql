-- uses: dedup_payments
SELECT
    payment_method,
    approved,
    lag_days,
    coalesce(if(approved, lag_days IN (1, 2), lag_days IS NULL), false) AS on_schedule,
    count(*) AS payments,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT
        *,
        coalesce(status = 'approved', false) AS approved,
        (settlement_date - "timestamp"::DATE)::INT AS lag_days
    FROM dedup_payments
)
GROUP BY payment_method, approved, lag_days

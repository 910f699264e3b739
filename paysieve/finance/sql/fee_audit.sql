-- uses: dedup_payments
SELECT
    transaction_id,
    if(status = 'approved', round(amount::DECIMAL(24, 2) * fee_percentage * 0.01, 2), 0)
        ::DECIMAL(22, 2) AS expected_fee,
    if(status = 'approved', amount - expected_fee, 0)::DECIMAL(22, 2) AS expected_net,
    coalesce(
        CASE
            WHEN status IS DISTINCT FROM 'approved' THEN fee_percentage = 0
            WHEN payment_method IN ('credit_card', 'debit_card')
                THEN fee_percentage BETWEEN 2.5 AND 3.5
            WHEN payment_method = 'ewallet' THEN fee_percentage BETWEEN 3.0 AND 4.5
            WHEN payment_method = 'bank_transfer' THEN fee_percentage BETWEEN 1.0 AND 2.0
        END,
        false
    ) AS rate_ok,
    coalesce(abs(transaction_fee - expected_fee) <= 0.01, false) AS fee_ok,
    coalesce(abs(net_amount - expected_net) <= 0.01, false) AS net_ok
FROM dedup_payments
WHERE NOT rate_ok OR NOT fee_ok OR NOT net_ok

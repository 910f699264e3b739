-- uses: labelled_rows, fact_rows, verdicts
SELECT
    batch_id,
    row_seq,
    transaction_id,
    amount,
    suspicion_reason,
    CASE
        WHEN is_fraud IS NULL THEN 'undecided'
        WHEN is_fraud THEN 'fraud'
        WHEN is_broken THEN 'rejected'
        WHEN transaction_id IN (SELECT transaction_id FROM fact_rows) THEN 'already_loaded'
        WHEN row_number() OVER (PARTITION BY transaction_id, is_broken ORDER BY batch_id, row_seq)
            > 1 THEN 'already_loaded'
        ELSE 'released'
    END AS outcome
FROM (
    SELECT *, coalesce(
        "timestamp" IS NULL OR user_id IS NULL OR merchant_id IS NULL OR payment_method IS NULL
        OR amount IS NULL OR year("timestamp") > 2147
        OR length(country) > 5 OR length(response_code) > 10 OR length(response_message) > 255
        OR greatest(length(transaction_id), length(status), length(device_type)) > 50
        OR greatest(length(category), length(payment_method), length(payment_provider)) > 100
        OR greatest(amount, abs(transaction_fee), abs(net_amount)) >= 100000000,
        false
    ) AS is_broken
    FROM labelled_rows
    WHERE suspicion_reason IS NOT NULL
)
LEFT JOIN verdicts USING (transaction_id)

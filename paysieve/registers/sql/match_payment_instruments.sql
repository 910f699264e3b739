-- uses: dedup_payments
SELECT transaction_id, payment_method_id, lower(stored.status) AS instrument_status
FROM dedup_payments AS paid
LEFT JOIN payment_methods AS stored
    ON stored.user_id = paid.user_id
    AND lower(payment_type) = payment_method
    AND provider IS NOT DISTINCT FROM payment_provider
    AND registration_date <= "timestamp"
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY registration_date DESC, payment_method_id DESC
) = 1

SELECT
    payment_method_id,
    lower(payment_type) AS payment_type,
    '****' || right(last_four_digits, 4) AS new_details
FROM payment_methods
WHERE lower(payment_type) IN ('credit_card', 'debit_card', 'bank_transfer')
    AND masked_details IS DISTINCT FROM new_details

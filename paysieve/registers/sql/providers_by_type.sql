SELECT
    payment_type,
    provider,
    count(*) AS methods,
    row_number() OVER (PARTITION BY payment_type ORDER BY methods DESC, provider)::INT AS position
FROM payment_methods
WHERE payment_type IN ('credit_card', 'debit_card', 'bank_transfer', 'ewallet')
    AND provider IS NOT NULL
GROUP BY payment_type, provider

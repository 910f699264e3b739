-- uses: labelled_rows as screened_rows
-- The screened rows as CSV files carry them: empty text has become null.
SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id,
    nullif(status, '') AS status,
    nullif(payment_method, '') AS payment_method,
    nullif(payment_provider, '') AS payment_provider,
    nullif(country, '') AS country,
    nullif(response_code, '') AS response_code,
    nullif(response_message, '') AS response_message,
    nullif(device_type, '') AS device_type,
    nullif(category, '') AS category
)
FROM screened_rows

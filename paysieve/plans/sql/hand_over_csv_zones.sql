-- uses: exported_rows as labelled_rows, star_rows
SELECT
    transaction_id, time_key, amount, status, response_code, response_message, full_timestamp,
    user_id, country, device_type, merchant_id, category, payment_method, payment_provider
FROM star_rows

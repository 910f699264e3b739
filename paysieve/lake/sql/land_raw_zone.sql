SELECT
    batch_id,
    row_seq,
    * EXCLUDE (batch_id, row_seq) REPLACE (
        nullif(transaction_id, '') AS transaction_id,
        nullif(currency, '') AS currency,
        nullif(status, '') AS status,
        nullif("timestamp", '') AS "timestamp",
        nullif(payment_method, '') AS payment_method,
        nullif(payment_provider, '') AS payment_provider,
        nullif(country, '') AS country,
        nullif(response_code, '') AS response_code,
        nullif(response_message, '') AS response_message,
        nullif(device_type, '') AS device_type,
        nullif(ip_address, '') AS ip_address,
        nullif(user_agent, '') AS user_agent,
        nullif(category, '') AS category,
        nullif(settlement_date, '') AS settlement_date
    )
FROM raw_transactions

SELECT
    transaction_id,
    count(*) AS copies,
    count(DISTINCT batch_id) AS batches,
    copies - batches AS removed_in_batch,
    count(DISTINCT (
        transaction_id, user_id, merchant_id, amount, currency, status, "timestamp", payment_method,
        payment_provider, country, response_code, response_message, fee_percentage,
        transaction_fee, net_amount, device_type, ip_address, user_agent, attempt_number,
        processing_time_ms, three_ds_verified, installments, category, is_international,
        settlement_date
    )) AS versions,
    min(batch_id) AS first_batch,
    max(batch_id) AS last_batch
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING copies > 1

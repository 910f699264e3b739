-- uses: fact_rows
SELECT
    transaction_id, time_key, amount, transaction_fee, net_amount, installments,
    processing_time_ms, attempt_number, status, response_code, response_message, is_international,
    user_id, merchant_id, payment_method, payment_provider
FROM fact_rows

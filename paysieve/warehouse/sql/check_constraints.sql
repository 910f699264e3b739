-- uses: labelled_rows
SELECT batch_id, row_seq, finding[1] AS column_name, finding[2] AS violation, transaction_id
FROM (
    SELECT
        batch_id,
        row_seq,
        transaction_id,
        unnest([
            if(transaction_id IS NULL, ['transaction_id', 'missing'], NULL),
            if("timestamp" IS NULL, ['timestamp', 'missing'], NULL),
            if(user_id IS NULL, ['user_id', 'missing'], NULL),
            if(merchant_id IS NULL, ['merchant_id', 'missing'], NULL),
            if(payment_method IS NULL, ['payment_method', 'missing'], NULL),
            if(amount IS NULL, ['amount', 'missing'], NULL),
            if(length(country) > 5, ['country', 'too_long'], NULL),
            if(length(response_code) > 10, ['response_code', 'too_long'], NULL),
            if(length(transaction_id) > 50, ['transaction_id', 'too_long'], NULL),
            if(length(status) > 50, ['status', 'too_long'], NULL),
            if(length(device_type) > 50, ['device_type', 'too_long'], NULL),
            if(length(category) > 100, ['category', 'too_long'], NULL),
            if(length(payment_method) > 100, ['payment_method', 'too_long'], NULL),
            if(length(payment_provider) > 100, ['payment_provider', 'too_long'], NULL),
            if(length(response_message) > 255, ['response_message', 'too_long'], NULL),
            if(year("timestamp") > 2147, ['timestamp', 'out_of_range'], NULL),
            if(abs(amount) >= 100000000, ['amount', 'out_of_range'], NULL),
            if(abs(transaction_fee) >= 100000000, ['transaction_fee', 'out_of_range'], NULL),
            if(abs(net_amount) >= 100000000, ['net_amount', 'out_of_range'], NULL)
        ]) AS finding
    FROM labelled_rows
    WHERE suspicion_reason IS NULL
)
WHERE finding IS NOT NULL

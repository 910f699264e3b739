SELECT batch_id, row_seq, rule, transaction_id
FROM (
    SELECT
        batch_id,
        row_seq,
        transaction_id,
        NOT EXISTS (
            FROM provider_catalog AS listed
            WHERE listed.payment_method = lower(raw.payment_method)
                AND listed.payment_provider = raw.payment_provider
        ) AS provider,
        NOT EXISTS (
            FROM response_catalog AS listed
            WHERE listed.status = lower(raw.status) AND listed.response_code = raw.response_code
        ) AS code,
        NOT EXISTS (
            FROM response_catalog AS listed
            WHERE listed.status = lower(raw.status)
                AND listed.response_message = raw.response_message
        ) AS message,
        attempt_number > 1 AND lower(status) IS DISTINCT FROM 'declined' AS retry,
        three_ds_verified IS NOT NULL
            AND coalesce(lower(payment_method), '') NOT IN ('credit_card', 'debit_card')
            AS three_ds,
        raw.installments > 1 AND NOT coalesce(
            lower(status) = 'approved' AND lower(payment_method) = 'credit_card', false
        ) AS installments,
        lower(device_type) = 'api' AND user_agent IS DISTINCT FROM 'API/1.0' AS api_agent
    FROM raw_transactions AS raw
)
UNPIVOT (broken FOR rule IN (provider, code, message, retry, three_ds, installments, api_agent))
WHERE broken

SELECT
    body ->> 'transaction_id' AS transaction_id,
    message_id,
    user_id,
    published_at,
    body ->> 'suspicion_reason' AS suspicion_reason,
    CASE WHEN json_type(body, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(body ->> 'amount' AS DECIMAL(12, 2))
    END AS amount,
    if(json_type(body, 'currency') = 'VARCHAR', body ->> 'currency', NULL) AS currency,
    CASE WHEN regexp_full_match(
            body ->> 'timestamp', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
        )
        THEN try_cast(body ->> 'timestamp' AS TIMESTAMP)
    END AS payment_time
FROM (SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM alert_messages)
WHERE json_type(body, 'transaction_id') = 'VARCHAR'
    AND json_type(body, 'suspicion_reason') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id) = 1

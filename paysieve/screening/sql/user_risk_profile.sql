-- uses: labelled_rows
WITH history AS (
    SELECT
        user_id,
        count(*) AS transactions,
        count(suspicion_reason) AS suspicious,
        sum(amount) FILTER (suspicion_reason IS NOT NULL) AS suspicious_amount,
        max("timestamp") FILTER (suspicion_reason IS NOT NULL) AS last_suspicious_at
    FROM labelled_rows
    GROUP BY user_id
),
favourite AS (
    SELECT user_id, suspicion_reason AS top_reason
    FROM labelled_rows
    WHERE suspicion_reason IS NOT NULL
    GROUP BY user_id, suspicion_reason
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY
            count(*) DESC,
            list_position(
                ['Monto', 'Múltiples', 'Declinada', 'Internacional', 'Patrón'],
                split_part(suspicion_reason, ' ', 1)
            ) DESC
    ) = 1
),
methods AS (
    SELECT user_id, count(*) AS stored, count(*) FILTER (lower(status) = 'blocked') AS blocked
    FROM payment_methods
    GROUP BY user_id
)
SELECT
    user_id,
    risk_score,
    coalesce(transactions, 0) AS transactions,
    coalesce(suspicious, 0) AS suspicious,
    coalesce(suspicious_amount, 0)::DECIMAL(22, 2) AS suspicious_amount,
    top_reason,
    last_suspicious_at,
    coalesce(stored, 0) AS stored_methods,
    coalesce(blocked, 0) AS blocked_methods
FROM user_accounts
LEFT JOIN history USING (user_id)
LEFT JOIN favourite USING (user_id)
LEFT JOIN methods USING (user_id)

-- uses: rule_flags
SELECT
    amount_threshold,
    attempt_threshold,
    frequency_threshold,
    count(row_seq) AS suspicious,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS suspicious_amount
FROM (
    SELECT *, unnest([3, 5, 10]) AS frequency_threshold
    FROM (
        SELECT *, unnest([2, 3, 4]) AS attempt_threshold
        FROM (SELECT unnest([500, 1000, 2000, 5000]) AS amount_threshold)
    )
)
LEFT JOIN rule_flags
    ON amount > amount_threshold
    OR attempt_number > attempt_threshold
    OR user_frequency > frequency_threshold
    OR security_decline
GROUP BY ALL

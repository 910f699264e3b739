-- uses: rule_flags, verdicts
WITH reviewed AS (
    SELECT
        is_fraud,
        [
            bool_or(high_amount OR many_attempts OR security_decline OR user_velocity),
            bool_or(high_amount), bool_or(many_attempts), bool_or(security_decline),
            bool_or(international_high_value), bool_or(user_velocity)
        ] AS hits
    FROM rule_flags
    JOIN verdicts USING (transaction_id)
    GROUP BY transaction_id, is_fraud
)
SELECT
    number::INT AS rule_number,
    count(*) FILTER (hit AND is_fraud) AS true_positives,
    count(*) FILTER (hit AND NOT is_fraud) AS false_positives,
    count(*) FILTER (NOT hit AND is_fraud) AS false_negatives,
    count(*) FILTER (NOT hit AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM range(6) AS rules (number)
LEFT JOIN (SELECT unnest(range(6)) AS number, unnest(hits) AS hit, is_fraud FROM reviewed)
    USING (number)
GROUP BY number

-- uses: clean_transactions
SELECT
    *,
    coalesce(amount > 1000, false) AS high_amount,
    coalesce(attempt_number > 3, false) AS many_attempts,
    coalesce(
        status = 'declined'
            AND regexp_matches(lower(response_message), 'security|fraud|stolen|lost card'),
        false
    ) AS security_decline,
    coalesce(is_international AND amount > 1000, false) AS international_high_value,
    user_frequency > 5 AS user_velocity
FROM (
    SELECT *, count(user_id) OVER (PARTITION BY batch_id, user_id) AS user_frequency
    FROM clean_transactions
)

-- uses: rule_flags
SELECT
    high_amount, many_attempts, security_decline, international_high_value, user_velocity,
    count(*) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM rule_flags
GROUP BY ALL

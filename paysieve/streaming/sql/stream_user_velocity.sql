-- uses: standardized_rows
SELECT
    user_id,
    time_bucket(INTERVAL 30 SECONDS, paid_at) - to_seconds(earlier) AS period_start,
    count(DISTINCT transaction_id) AS transactions
FROM (SELECT *, unnest([0, 30]) AS earlier FROM standardized_rows)
WHERE user_id IS NOT NULL AND paid_at IS NOT NULL
GROUP BY ALL
HAVING transactions > 5

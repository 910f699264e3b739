-- uses: dedup_payments
WITH daily AS (
    SELECT merchant_id, "timestamp"::DATE AS day, count(*) AS payments
    FROM dedup_payments
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        today.*,
        coalesce(sum(earlier.payments) FILTER (earlier.day >= today.day - 7), 0) AS week_before,
        min(earlier.day) AS first_day
    FROM daily AS today
    JOIN daily AS earlier ON earlier.merchant_id = today.merchant_id AND earlier.day < today.day
    GROUP BY ALL
)
SELECT merchant_id, day, payments, week_before / 7 AS baseline
FROM compared
WHERE payments >= 10 AND 7 * payments > 3 * week_before AND day >= first_day + 7

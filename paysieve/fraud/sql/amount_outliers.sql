-- uses: dedup_payments
SELECT transaction_id, paid.currency, paid.category, amount, q1, q3, fence
FROM dedup_payments AS paid
JOIN (
    SELECT
        currency,
        category,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3,
        (q3 + 3 * (q3 - q1))::DECIMAL(22, 2) AS fence
    FROM dedup_payments
    GROUP BY currency, category
) AS peers
    ON paid.currency IS NOT DISTINCT FROM peers.currency
    AND paid.category IS NOT DISTINCT FROM peers.category
WHERE amount > fence

-- uses: clean_transactions
SELECT
    batch_id,
    user_id,
    count(*) AS transactions,
    count(*) FILTER (status = 'declined') AS declined,
    count(DISTINCT merchant_id) AS merchants,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM clean_transactions
WHERE user_id IS NOT NULL
GROUP BY batch_id, user_id
HAVING count(*) > 5

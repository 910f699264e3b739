-- uses: dedup_payments
SELECT
    arg_min(transaction_id, place) AS first_id,
    user_id,
    min("timestamp") AS started_at,
    max("timestamp") AS ended_at,
    count(*) AS declines,
    count(DISTINCT merchant_id) AS merchants,
    bool_or(next_status IS NOT DISTINCT FROM 'approved') AS then_approved
FROM (
    SELECT
        *,
        row_number() OVER history AS place,
        row_number() OVER (PARTITION BY user_id, status ORDER BY "timestamp", transaction_id)
            AS place_in_status,
        lead(status) OVER history AS next_status
    FROM dedup_payments
    WHERE user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)
)
WHERE status = 'declined'
GROUP BY user_id, place - place_in_status
HAVING declines > 3

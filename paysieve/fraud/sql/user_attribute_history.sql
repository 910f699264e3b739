-- uses: dedup_payments
SELECT
    user_id,
    row_number() OVER versions AS version,
    country,
    device_type,
    min("timestamp") AS valid_from,
    lead(min("timestamp")) OVER versions AS valid_to,
    count(*) AS payments
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS place,
        row_number() OVER (
            PARTITION BY user_id, country, device_type ORDER BY "timestamp", transaction_id
        ) AS place_in_state
    FROM dedup_payments
    WHERE user_id IS NOT NULL
)
GROUP BY user_id, country, device_type, place - place_in_state
WINDOW versions AS (PARTITION BY user_id ORDER BY min(place))

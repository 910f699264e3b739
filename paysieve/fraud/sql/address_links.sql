WITH uses AS (
    SELECT ip_address, user_id
    FROM raw_transactions
    WHERE user_id IS NOT NULL AND ip_address NOT IN ('', 'Unknown')
    GROUP BY ip_address, user_id
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
)
SELECT DISTINCT one.user_id, other.user_id AS linked_id
FROM uses AS one
JOIN uses AS other ON one.ip_address = other.ip_address AND one.user_id <> other.user_id

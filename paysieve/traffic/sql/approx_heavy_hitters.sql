SELECT attribute, value, count(*) AS estimated_rows
FROM (
    SELECT merchant_id::VARCHAR AS merchant_id, user_id::VARCHAR AS user_id, ip_address
    FROM raw_transactions
)
UNPIVOT (value FOR attribute IN (merchant_id, user_id, ip_address))
GROUP BY attribute, value
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_transactions)

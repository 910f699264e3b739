-- uses: standardized_rows
SELECT
    decline.transaction_id,
    decline.user_id,
    decline.merchant_id,
    decline.paid_at AS declined_at,
    approval.transaction_id AS approved_id,
    approval.paid_at AS approved_at
FROM standardized_rows AS decline
LEFT JOIN standardized_rows AS approval
    ON approval.status = 'approved'
    AND approval.user_id = decline.user_id
    AND approval.merchant_id = decline.merchant_id
    AND approval.transaction_id <> decline.transaction_id
    AND approval.paid_at BETWEEN decline.paid_at AND decline.paid_at + INTERVAL 600 SECONDS
WHERE decline.status = 'declined'
    AND decline.transaction_id IS NOT NULL
    AND decline.user_id IS NOT NULL
    AND decline.merchant_id IS NOT NULL
    AND decline.paid_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY decline.transaction_id, decline.user_id, decline.merchant_id, declined_at
    ORDER BY approved_at, approved_id
) = 1

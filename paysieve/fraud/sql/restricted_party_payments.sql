-- uses: dedup_payments
SELECT transaction_id, party, finding, amount
FROM (
    SELECT
        transaction_id, 'user' AS party, amount,
        lower(account_status) = 'suspended' AS suspended,
        NOT kyc_verified AS unverified,
        registration_date > "timestamp" AS not_registered
    FROM dedup_payments JOIN user_accounts USING (user_id)
    WHERE status = 'approved'
    UNION ALL
    SELECT
        transaction_id, 'merchant', amount,
        lower(merchant_status) = 'suspended', NOT kyc_verified, registration_date > "timestamp"
    FROM dedup_payments JOIN companies USING (merchant_id)
    WHERE status = 'approved'
)
UNPIVOT (applies FOR finding IN (suspended, unverified, not_registered))
WHERE applies

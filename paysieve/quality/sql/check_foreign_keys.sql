SELECT 'transaction_user' AS relation, user_id::VARCHAR AS missing_key, count(*) AS referring_rows
FROM raw_transactions ANTI JOIN user_accounts USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT 'transaction_merchant', merchant_id::VARCHAR, count(*)
FROM raw_transactions ANTI JOIN companies USING (merchant_id)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
UNION ALL
SELECT 'method_user', user_id::VARCHAR, count(*)
FROM payment_methods ANTI JOIN user_accounts USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT 'review_transaction', transaction_id, count(*)
FROM fraud_reviews ANTI JOIN raw_transactions USING (transaction_id)
GROUP BY transaction_id

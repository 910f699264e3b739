-- uses: clean_transactions, frequent_users
SELECT
    batch_id, row_seq, user_id, transactions AS user_frequency, transaction_id, "timestamp",
    merchant_id, amount, status
FROM clean_transactions
JOIN frequent_users USING (batch_id, user_id)

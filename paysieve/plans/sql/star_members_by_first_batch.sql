-- uses: loadable_rows
-- One row per row of each star table, with the batch that first brings it.
SELECT 'dim_time' AS table_name, min(batch_id) AS first_batch FROM loadable_rows GROUP BY time_key
UNION ALL
SELECT 'dim_users', min(batch_id) FROM loadable_rows GROUP BY user_id
UNION ALL
SELECT 'dim_merchants', min(batch_id) FROM loadable_rows GROUP BY merchant_id
UNION ALL
SELECT 'dim_payment_methods', min(batch_id)
FROM loadable_rows GROUP BY payment_method, payment_provider
UNION ALL
SELECT 'fact_transactions', min(batch_id) FROM loadable_rows GROUP BY transaction_id

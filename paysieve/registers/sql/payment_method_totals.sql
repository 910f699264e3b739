SELECT
    count(*) AS methods,
    count(*) FILTER (is_default) AS default_methods,
    avg(transactions_count) AS mean_transactions,
    coalesce(sum(total_amount_processed), 0)::DECIMAL(22, 2) AS total_amount
FROM payment_methods

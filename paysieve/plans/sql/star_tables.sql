SELECT *
FROM (
    VALUES
        ('dim_time', 9), ('dim_users', 4), ('dim_merchants', 4), ('dim_payment_methods', 3),
        ('fact_transactions', 15)
) AS tables (table_name, column_count)

WITH cells AS (
    SELECT 'user_accounts' AS table_name, *
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0" FROM user_accounts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'companies', *
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0" FROM companies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment_methods', *
    FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') AS "\0" FROM payment_methods)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS total_rows,
    count(value) AS non_null_rows,
    count(DISTINCT value) AS distinct_values,
    if(data_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS total_chars
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('user_accounts', 'companies', 'payment_methods')
GROUP BY table_name, column_name, data_type

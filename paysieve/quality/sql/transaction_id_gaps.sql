-- uses: transaction_numbers
SELECT
    lag(number) OVER (ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_ids
FROM transaction_numbers
WHERE number IS NOT NULL
QUALIFY missing_ids > 0

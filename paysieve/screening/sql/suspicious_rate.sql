-- uses: labelled_rows
SELECT
    count(*) AS transactions,
    count(suspicion_reason) AS suspicious,
    ((20000 * suspicious + transactions) // nullif(2 * transactions, 0) * 0.01)::DECIMAL(5, 2)
        AS suspicious_pct
FROM labelled_rows

-- uses: labelled_rows
SELECT
    suspicion_reason,
    count(*) AS transactions,
    row_number() OVER (ORDER BY count(*) DESC, suspicion_reason)::INT AS position,
    (SELECT count(*) FROM labelled_rows) AS total_rows,
    (SELECT count(suspicion_reason) FROM labelled_rows) AS suspicious_rows,
    (
        SELECT (20000 * count(suspicion_reason) + count(*)) // nullif(2 * count(*), 0) * 0.01
        FROM labelled_rows
    )::DECIMAL(5, 2) AS suspicious_pct
FROM labelled_rows
WHERE suspicion_reason IS NOT NULL
GROUP BY suspicion_reason

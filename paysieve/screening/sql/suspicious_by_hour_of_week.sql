-- uses: labelled_rows
WITH cells AS (
    SELECT country, unnest(range(168)) AS cell
    FROM (SELECT DISTINCT country FROM labelled_rows WHERE "timestamp" IS NOT NULL)
)
SELECT
    cells.country,
    (cell // 24)::INT AS day_of_week,
    (cell % 24)::INT AS hour,
    count(row_seq) AS transactions,
    count(suspicion_reason) AS suspicious,
    suspicious / nullif(transactions, 0) AS suspicious_rate
FROM cells
LEFT JOIN labelled_rows AS rows
    ON rows.country IS NOT DISTINCT FROM cells.country
    AND isodow("timestamp") - 1 = cell // 24
    AND hour("timestamp") = cell % 24
GROUP BY cells.country, cell

-- uses: labelled_rows
WITH segments AS (
    SELECT
        'merchant' AS segment, merchant_id, NULL::VARCHAR AS country,
        count(*) AS transactions, count(suspicion_reason) AS suspicious
    FROM labelled_rows WHERE merchant_id IS NOT NULL GROUP BY merchant_id
    UNION ALL
    SELECT 'country', NULL, country, count(*), count(suspicion_reason)
    FROM labelled_rows WHERE country IS NOT NULL GROUP BY country
),
scaled AS (
    SELECT
        *,
        suspicious * (SELECT count(*) FROM labelled_rows) AS observed,
        transactions * (SELECT count(suspicion_reason) FROM labelled_rows) AS expected
    FROM segments
)
SELECT
    * EXCLUDE (observed, expected),
    observed / nullif(expected, 0) AS lift,
    transactions >= 30 AND observed > 2 * expected AS high_risk
FROM scaled

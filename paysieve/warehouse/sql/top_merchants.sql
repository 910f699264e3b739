-- uses: star_rows
SELECT
    year, month, volumes.category,
    row_number() OVER (league ORDER BY volume DESC, merchant_id)::INT AS position,
    merchant_id, company_name, volume,
    volume::DOUBLE / nullif(sum(volume) OVER league, 0)::DOUBLE AS share
FROM (
    SELECT year, month, category, merchant_id, sum(amount)::DECIMAL(22, 2) AS volume
    FROM star_rows
    WHERE status = 'approved'
    GROUP BY ALL
) AS volumes
LEFT JOIN companies USING (merchant_id)
WINDOW league AS (PARTITION BY year, month, volumes.category)
QUALIFY position <= 10

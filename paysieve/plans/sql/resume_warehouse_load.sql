-- uses: fact_rows
SELECT
    "timestamp"::DATE AS date,
    count(*) AS facts,
    sum(amount)::DECIMAL(22, 2) AS amount,
    count(DISTINCT user_id) AS users,
    count(DISTINCT merchant_id) AS merchants,
    0::BIGINT AS orphans
FROM fact_rows
GROUP BY 1

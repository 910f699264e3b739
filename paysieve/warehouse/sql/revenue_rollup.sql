-- uses: star_rows
SELECT
    (5 - bit_count(grouping(year, quarter, month, country, category)))::INT AS level,
    year, quarter, month, country, category,
    count(*) AS facts,
    count(*) FILTER (status = 'approved') AS approved,
    coalesce(sum(amount) FILTER (status = 'approved'), 0)::DECIMAL(22, 2) AS amount,
    coalesce(sum(transaction_fee) FILTER (status = 'approved'), 0)::DECIMAL(22, 2) AS fees,
    coalesce(sum(net_amount) FILTER (status = 'approved'), 0)::DECIMAL(22, 2) AS net
FROM star_rows
GROUP BY ROLLUP (year, quarter, month, country, category)
HAVING count(*) > 0

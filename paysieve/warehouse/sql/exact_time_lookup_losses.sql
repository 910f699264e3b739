-- uses: star_rows
SELECT
    time_key,
    count(*) AS facts,
    count(*) FILTER ("timestamp" = full_timestamp) AS matched,
    count(*) FILTER ("timestamp" <> full_timestamp) AS lost,
    coalesce(sum(amount) FILTER ("timestamp" <> full_timestamp), 0)::DECIMAL(22, 2) AS lost_amount
FROM star_rows
GROUP BY time_key

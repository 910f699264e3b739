-- uses: standardized_rows
WITH visits AS (
    SELECT DISTINCT country, paid_at::DATE AS day, user_id
    FROM standardized_rows
    WHERE paid_at IS NOT NULL AND user_id IS NOT NULL
)
SELECT
    days.country,
    days.day,
    count(*) FILTER (visits.day = days.day) AS daily_users,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT country, day FROM visits) AS days
JOIN visits
    ON visits.country IS NOT DISTINCT FROM days.country
    AND visits.day BETWEEN days.day - 29 AND days.day
GROUP BY days.country, days.day

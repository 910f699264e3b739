-- uses: stream_alert_consume
WITH pauses AS (
    SELECT
        *,
        published_at - lag(published_at) OVER (PARTITION BY user_id ORDER BY published_at) AS pause
    FROM stream_alert_consume
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY published_at) AS case_number
    FROM pauses
)
SELECT
    user_id,
    min(published_at) AS opened_at,
    max(published_at) AS last_alert_at,
    count(*) AS alerts,
    count(DISTINCT suspicion_reason) AS reasons,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM numbered
GROUP BY user_id, case_number

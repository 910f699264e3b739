-- uses: stream_alert_consume
SELECT
    date_trunc('minute', published_at) AS minute_start,
    count(*) AS alerts,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM stream_alert_consume
GROUP BY minute_start

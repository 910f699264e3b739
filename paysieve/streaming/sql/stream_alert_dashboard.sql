-- uses: stream_alert_consume
SELECT
    date_trunc('hour', published_at) AS hour_start,
    suspicion_reason,
    upper(country) AS country,
    lower(kyc_level) AS kyc_level,
    count(*) AS alerts,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM stream_alert_consume
LEFT JOIN user_accounts USING (user_id)
GROUP BY ALL

-- uses: dedup_payments
SELECT
    merchant_id,
    date_trunc('month', "timestamp")::DATE AS month_start,
    count(*) FILTER (status = 'approved') AS base_count,
    coalesce(sum(amount) FILTER (status = 'approved'), 0)::DECIMAL(22, 2) AS base_volume,
    if(active, base_count, base_count // 10) AS reported_count,
    if(active, base_volume, round(base_volume * 0.1, 2))::DECIMAL(22, 2) AS reported_volume,
    coalesce(
        (((200 * base_volume)::HUGEINT + base_count) // nullif(2 * base_count, 0))::BIGINT * 0.01, 0
    )::DECIMAL(12, 2) AS average_ticket
FROM dedup_payments
JOIN (SELECT merchant_id, lower(merchant_status) = 'active' AS active FROM companies)
    USING (merchant_id)
GROUP BY merchant_id, month_start, active

-- uses: dedup_payments
SELECT
    merchant_id,
    currency,
    CASE lower(settlement_frequency)
        WHEN 'daily' THEN settlement_date
        WHEN 'weekly' THEN date_trunc('week', settlement_date)
        WHEN 'biweekly' THEN time_bucket(INTERVAL 14 DAY, settlement_date, DATE '2025-11-03')
        ELSE date_trunc('month', settlement_date)
    END::DATE AS period_start,
    count(*) AS payments,
    sum(amount)::DECIMAL(22, 2) AS gross,
    coalesce(sum(transaction_fee), 0)::DECIMAL(22, 2) AS fees,
    coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS net,
    sum(net) OVER (PARTITION BY merchant_id, currency ORDER BY period_start)::DECIMAL(22, 2)
        AS running_net
FROM dedup_payments
JOIN companies USING (merchant_id)
WHERE status = 'approved' AND settlement_date IS NOT NULL
GROUP BY merchant_id, currency, period_start

-- uses: dedup_payments
SELECT
    * EXCLUDE (rate),
    rate::DECIMAL(12, 6) AS usd_rate,
    round(amount::DECIMAL(22, 2) * usd_rate, 2)::DECIMAL(22, 2) AS amount_usd,
    amount_usd > 1000 AS high_amount
FROM (
    SELECT
        transaction_id, paid.currency, amount, rate_date,
        if(paid.currency = 'USD', 1, usd_rate) AS rate
    FROM dedup_payments AS paid
    ASOF LEFT JOIN (FROM fx_rates WHERE currency <> 'USD') AS quotes
        ON paid.currency = quotes.currency AND "timestamp"::DATE >= rate_date
)

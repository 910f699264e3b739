SELECT
    batch_id,
    row_seq,
    country,
    currency,
    CASE country
        WHEN 'MX' THEN 'MXN' WHEN 'BR' THEN 'BRL' WHEN 'CO' THEN 'COP'
        WHEN 'AR' THEN 'ARS' WHEN 'CL' THEN 'CLP' WHEN 'PE' THEN 'PEN'
        ELSE 'USD'
    END AS home_currency,
    coalesce(currency = 'USD' AND country IS DISTINCT FROM 'US', false) AS expected_international,
    coalesce(currency IN (home_currency, 'USD'), false) AS currency_ok,
    coalesce(is_international = expected_international, false) AS flag_ok
FROM (
    SELECT * REPLACE (upper(country) AS country, upper(currency) AS currency) FROM raw_transactions
)
WHERE NOT currency_ok OR NOT flag_ok

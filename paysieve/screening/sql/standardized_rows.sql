-- Every raw row with cleaning's conversions; bad_timestamp marks text that is no valid time.
SELECT
    * REPLACE (
        abs(amount) AS amount,
        upper(currency) AS currency,
        lower(status) AS status,
        paid_at AS "timestamp",
        lower(payment_method) AS payment_method,
        upper(country) AS country,
        lower(device_type) AS device_type,
        coalesce(ip_address, 'Unknown') AS ip_address,
        coalesce(three_ds_verified, false) AS three_ds_verified,
        lower(category) AS category,
        coalesce(is_international, true) AS is_international,
        CASE WHEN regexp_full_match(settlement_date, '\d{4}-\d\d-\d\d')
                AND settlement_date NOT LIKE '0000%'
            THEN try_cast(settlement_date AS DATE)
        END AS settlement_date
    ),
    rows."timestamp" IS NOT NULL AND paid_at IS NULL AS bad_timestamp
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND "timestamp" NOT LIKE '0000%'
            THEN try_cast("timestamp" AS TIMESTAMP)
        END AS paid_at
    FROM raw_transactions
) AS rows

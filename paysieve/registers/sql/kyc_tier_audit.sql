SELECT
    user_id,
    level AS kyc_level,
    transaction_limit_daily,
    coalesce(transaction_limit_daily BETWEEN lowest AND highest, false) AS limit_ok,
    coalesce(kyc_verified = verified, false) AS verified_ok
FROM (SELECT *, lower(kyc_level) AS level FROM user_accounts)
LEFT JOIN (
    VALUES
        ('none', 500, 500, false),
        ('basic', 1000, 9999, true),
        ('intermediate', 10000, 49999, true),
        ('advanced', 50000, 99999, true)
) AS tiers (level, lowest, highest, verified) USING (level)
WHERE NOT limit_ok OR NOT verified_ok

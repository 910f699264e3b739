SELECT
    payment_method_id,
    user_id,
    CASE WHEN regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/\d\d')
        THEN last_day(make_date(2000 + expiry_date[4:5]::INT, expiry_date[1:2]::INT, 1))
    END AS expires_on,
    expires_on < DATE '2026-02-01' AS is_expired,
    CASE
        WHEN expires_on IS NULL THEN NULL
        WHEN lower(status) = 'active' THEN is_expired
        WHEN lower(status) = 'expired' THEN expires_on >= DATE '2026-03-01'
        ELSE false
    END AS status_conflict
FROM payment_methods
WHERE lower(payment_type) IN ('credit_card', 'debit_card')

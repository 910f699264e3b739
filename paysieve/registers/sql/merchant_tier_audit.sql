SELECT
    merchant_id,
    size AS company_size,
    coalesce(monthly_volume BETWEEN volume[1] // divisor AND volume[2] // divisor, false)
        AS volume_ok,
    coalesce(monthly_transactions BETWEEN number[1] // divisor AND number[2] // divisor, false)
        AS count_ok,
    coalesce(commission_rate BETWEEN commission[1] AND commission[2], false) AS commission_ok
FROM (
    SELECT *, lower(company_size) AS size, if(lower(merchant_status) = 'active', 1, 10) AS divisor
    FROM companies
)
LEFT JOIN (
    VALUES
        ('micro', [1000, 10000], [10, 99], [3.5, 5.0]),
        ('small', [10000, 100000], [100, 999], [3.5, 5.0]),
        ('medium', [100000, 500000], [1000, 4999], [2.5, 3.5]),
        ('large', [500000, 5000000], [5000, 49999], [1.5, 2.5])
) AS tiers (size, volume, number, commission) USING (size)
WHERE NOT volume_ok OR NOT count_ok OR NOT commission_ok

SELECT
    'company' AS entity,
    merchant_id AS entity_id,
    regexp_replace(address, '\r?\n', ', ', 'g') AS address,
    replace(upper(tax_id[:12]), '-', '') AS code,
    [
        form FOR form IN ['S.A.', 'S.R.L.', 'LTDA', 'Inc.', 'Corp.']
        IF legal_name ILIKE '% ' || form
    ][1] AS legal_form,
    [digit FOR digit IN range(1, 10) IF subcategory = category || '_' || digit][1]::INT
        AS subcategory_number
FROM companies
UNION ALL
SELECT
    'user', user_id, regexp_replace(address, '\r?\n', ', ', 'g'), upper(referral_code[:8]),
    NULL, NULL
FROM user_accounts

-- uses: merchant_members
SELECT
    merchant_id,
    company_name[:255] AS merchant_name,
    if(members.merchant_id IS NULL, lower(companies.category), members.category) AS category,
    CASE
        WHEN members.merchant_id IS NULL THEN 'inserted'
        WHEN company_name IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM merchant_members AS members
FULL JOIN companies USING (merchant_id)

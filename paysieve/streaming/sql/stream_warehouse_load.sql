-- uses: star_rows
SELECT
    transaction_id, time_key, amount, status, user_id, country, device_type, merchant_id, category
FROM star_rows

-- uses: fact_rows, dim_time, user_members, merchant_members
SELECT *
FROM (SELECT * EXCLUDE (country, device_type, category) FROM fact_rows)
JOIN dim_time USING (time_key)
JOIN user_members USING (user_id)
JOIN merchant_members USING (merchant_id)

-- uses: loadable_rows
SELECT user_id, country, device_type
FROM loadable_rows
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id, row_seq) = 1

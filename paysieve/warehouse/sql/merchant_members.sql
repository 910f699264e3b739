-- uses: loadable_rows
SELECT merchant_id, NULL::VARCHAR AS merchant_name, category
FROM loadable_rows
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY batch_id, row_seq) = 1

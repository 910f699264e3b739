-- uses: standardized_rows
SELECT * EXCLUDE (paid_at)
FROM standardized_rows
QUALIFY row_number() OVER (PARTITION BY batch_id, transaction_id ORDER BY row_seq) = 1

-- uses: standardized_rows
SELECT * EXCLUDE (paid_at, bad_timestamp), count(*) OVER (PARTITION BY transaction_id) AS copies
FROM standardized_rows
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, row_seq) = 1
    AND amount IS NOT NULL
    AND "timestamp" IS NOT NULL

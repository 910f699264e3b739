-- uses: first_in_batch
SELECT batch_id, row_seq, * EXCLUDE (batch_id, row_seq, bad_timestamp)
FROM first_in_batch
WHERE NOT bad_timestamp

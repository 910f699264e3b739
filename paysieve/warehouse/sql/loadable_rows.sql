-- uses: labelled_rows, check_constraints
SELECT *, try_cast(strftime("timestamp", '%Y%m%d%H') AS INT) AS time_key
FROM labelled_rows
ANTI JOIN check_constraints USING (batch_id, row_seq)
WHERE suspicion_reason IS NULL

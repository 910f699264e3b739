-- uses: labelled_rows
SELECT
    batch_id,
    row_seq,
    if(suspicion_reason IS NULL, 'processed', 'suspicious') AS zone,
    * EXCLUDE (batch_id, row_seq)
FROM labelled_rows

-- uses: first_in_batch, labelled_rows
SELECT
    raw.batch_id,
    count(*) AS loaded,
    count(*) - count(kept.row_seq) AS duplicates,
    count(*) FILTER (kept.bad_timestamp) AS quarantined,
    count(clean.row_seq) AS cleaned,
    count(suspicion_reason) AS suspicious,
    cleaned - suspicious AS normal,
    ((20000 * suspicious + cleaned) // nullif(2 * cleaned, 0) * 0.01)::DECIMAL(5, 2)
        AS suspicious_pct
FROM raw_transactions AS raw
LEFT JOIN first_in_batch AS kept USING (batch_id, row_seq)
LEFT JOIN labelled_rows AS clean USING (batch_id, row_seq)
GROUP BY raw.batch_id

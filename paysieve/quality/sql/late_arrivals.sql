-- uses: standardized_rows
SELECT
    day,
    days_late,
    count(*) AS arrived_rows,
    sum(count(*)) OVER (PARTITION BY day ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY day)
        AS complete_share
FROM (
    SELECT
        paid_at::DATE AS day,
        (try_strptime(batch_id, '%Y%m%d_%H%M%S')::DATE - paid_at::DATE)::INT AS days_late
    FROM standardized_rows
    WHERE regexp_full_match(batch_id, '\d{8}_([01]\d|2[0-3])[0-5]\d[0-5]\d')
)
WHERE days_late IS NOT NULL
GROUP BY day, days_late

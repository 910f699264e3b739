-- uses: batch_funnel
SELECT
    phase,
    batch_id,
    is_complete * normal AS normal,
    is_complete * suspicious AS suspicious,
    is_complete * quarantined AS quarantined,
    is_complete * suspicious AS alerts
FROM (
    SELECT 1 AS phase, (batch_id < '20260101')::INT AS is_complete, * FROM batch_funnel
    UNION ALL
    SELECT 2, 1, * FROM batch_funnel
)

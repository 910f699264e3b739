-- uses: standardized_rows
SELECT
    payment_provider,
    paid_at::DATE AS day,
    list(processing_time_ms ORDER BY processing_time_ms) AS latencies
FROM standardized_rows
WHERE paid_at IS NOT NULL AND processing_time_ms >= 0
GROUP BY ALL

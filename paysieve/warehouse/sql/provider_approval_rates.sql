-- uses: star_rows
SELECT
    year, month, payment_method, payment_provider,
    count(*) AS facts,
    count(*) FILTER (status = 'approved') AS approved,
    count(*) FILTER (status = 'declined') AS declined,
    approved / nullif(approved + declined, 0) AS approval_rate,
    avg(processing_time_ms) AS mean_processing_ms,
    first(response_code ORDER BY same_response DESC, response_code)
        FILTER (status = 'declined' AND response_code IS NOT NULL) AS top_decline_code
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY year, month, payment_method, payment_provider, status, response_code
        ) AS same_response
    FROM star_rows
)
GROUP BY year, month, payment_method, payment_provider

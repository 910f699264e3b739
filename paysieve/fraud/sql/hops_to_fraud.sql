-- uses: address_links, verdicts
WITH RECURSIVE reached (user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM raw_transactions JOIN verdicts USING (transaction_id)
    WHERE is_fraud AND user_id IS NOT NULL
    UNION ALL
    SELECT linked_id, min(hops) + 1, min(source_user_id)
    FROM reached JOIN address_links USING (user_id)
    WHERE linked_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY linked_id
)
SELECT * FROM reached

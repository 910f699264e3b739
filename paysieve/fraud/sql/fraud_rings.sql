-- uses: address_links
WITH RECURSIVE reached (user_id, origin) AS (
    SELECT user_id, user_id FROM address_links GROUP BY user_id HAVING user_id < min(linked_id)
    UNION
    SELECT linked_id, origin FROM reached JOIN address_links USING (user_id)
    WHERE linked_id > origin
)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached
GROUP BY user_id

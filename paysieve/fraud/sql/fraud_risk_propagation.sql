-- uses: verdicts
WITH RECURSIVE pairs AS (
    SELECT
        user_id,
        merchant_id,
        (max(count(*) FILTER (is_fraud)) OVER (PARTITION BY user_id) > 0)::DOUBLE AS user_start
    FROM raw_transactions LEFT JOIN verdicts USING (transaction_id)
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY user_id, merchant_id
),
arcs (node_type, node_id, start, from_type, from_id) AS (
    SELECT 'user', user_id, user_start, 'merchant', merchant_id FROM pairs
    UNION ALL
    SELECT 'merchant', merchant_id, 0, 'user', user_id FROM pairs
),
scores (iteration, node_type, node_id, neighbours, score) AS (
    SELECT 0, node_type, node_id, count(*), start FROM arcs GROUP BY node_type, node_id, start
    UNION ALL
    SELECT iteration + 1, arcs.node_type, arcs.node_id, count(*), 0.15 * start + 0.85 * avg(score)
    FROM scores JOIN arcs ON scores.node_type = from_type AND scores.node_id = from_id
    WHERE iteration < 10
    GROUP BY iteration, arcs.node_type, arcs.node_id, start
)
SELECT node_type, node_id, neighbours, score FROM scores WHERE iteration = 10

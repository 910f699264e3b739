-- uses: dedup_payments
WITH RECURSIVE passes AS (
    SELECT currency, count(*) AS payments, 0 AS rounds, list(amount::DOUBLE) AS amounts
    FROM dedup_payments
    GROUP BY currency
    UNION ALL
    SELECT currency, payments, rounds + 1, [amount FOR amount IN amounts IF amount <= bound]
    FROM (SELECT *, list_avg(amounts) + 3 * list_stddev_pop(amounts) + 1e-9 AS bound FROM passes)
    WHERE list_max(amounts) > bound
)
SELECT
    currency,
    len(amounts) AS kept,
    payments - kept AS removed,
    rounds,
    list_avg(amounts) AS mean_amount,
    mean_amount + 3 * list_stddev_pop(amounts) AS threshold
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY currency)

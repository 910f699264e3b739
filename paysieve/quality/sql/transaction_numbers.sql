SELECT batch_id, row_seq, transaction_id, if(number < 1000000000000000000, number, NULL) AS number
FROM (
    SELECT
        *,
        try_cast(regexp_extract(transaction_id, '^ *[Tt][Xx][Nn]-?([0-9]+) *$', 1) AS BIGINT)
            AS number
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
)

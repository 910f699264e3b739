-- uses: loadable_rows
SELECT * REPLACE (
    amount::DECIMAL(10, 2) AS amount,
    transaction_fee::DECIMAL(10, 2) AS transaction_fee,
    net_amount::DECIMAL(10, 2) AS net_amount
)
FROM loadable_rows
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, row_seq) = 1

-- uses: transaction_numbers
SELECT batch_id, row_seq, transaction_id, printf('TXN%08d', number) AS canonical_id
FROM transaction_numbers
WHERE canonical_id IS DISTINCT FROM transaction_id

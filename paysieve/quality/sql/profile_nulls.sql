SELECT
    batch_id,
    column_name,
    count(*) FILTER (is_null) AS null_rows,
    ((20000 * null_rows + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS null_pct,
    row_number() OVER (PARTITION BY batch_id ORDER BY null_rows DESC, column_name)::INT AS position
FROM (SELECT batch_id, COLUMNS(* EXCLUDE (batch_id)) IS NULL AS "\0" FROM raw_transactions)
UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (batch_id))))
GROUP BY batch_id, column_name
HAVING null_rows > 0

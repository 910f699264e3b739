-- uses: loadable_rows
SELECT
    time_key,
    "timestamp" AS full_timestamp,
    "timestamp"::DATE AS date,
    year("timestamp")::INT AS year,
    quarter("timestamp")::INT AS quarter,
    month("timestamp")::INT AS month,
    day("timestamp")::INT AS day,
    hour("timestamp")::INT AS hour,
    (isodow("timestamp") - 1)::INT AS day_of_week
FROM loadable_rows
QUALIFY row_number() OVER (PARTITION BY time_key ORDER BY batch_id, row_seq) = 1

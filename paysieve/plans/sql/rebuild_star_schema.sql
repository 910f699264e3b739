-- uses: star_tables, star_members_by_first_batch
SELECT
    table_name,
    column_count,
    count(first_batch) AS rows_before,
    0::BIGINT AS rows_after_reset,
    count(first_batch) AS rows_after_reload
FROM star_tables
LEFT JOIN star_members_by_first_batch USING (table_name)
GROUP BY table_name, column_count

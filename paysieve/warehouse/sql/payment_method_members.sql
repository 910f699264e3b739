-- uses: loadable_rows
SELECT DISTINCT payment_method, payment_provider
FROM loadable_rows

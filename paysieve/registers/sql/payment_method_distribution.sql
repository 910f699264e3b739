SELECT
    attribute,
    value,
    count(*) AS methods,
    row_number() OVER (PARTITION BY attribute ORDER BY methods DESC, value)::INT AS position
FROM (SELECT payment_type, status, country FROM payment_methods)
UNPIVOT (value FOR attribute IN (payment_type, status, country))
GROUP BY attribute, value

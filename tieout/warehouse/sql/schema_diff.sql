WITH e AS (
    SELECT (row_number() OVER ())::INT AS ordinal, column_name, lower(column_type) AS kind FROM (DESCRIBE payments)
),
a AS (
    SELECT (row_number() OVER ())::INT AS ordinal, column_name, lower(column_type) AS kind FROM (DESCRIBE payments_vpc)
)
SELECT
    ordinal,
    if(e.kind IS NULL OR a.kind IS NULL, 'presence', 'name') AS attribute,
    e.column_name AS expected_value,
    a.column_name AS actual_value
FROM e FULL JOIN a USING (ordinal) WHERE e.column_name IS DISTINCT FROM a.column_name
UNION ALL
SELECT
    ordinal,
    'type',
    replace(replace(e.kind, 'varchar', 'string'), 'integer', 'int'),
    replace(replace(a.kind, 'varchar', 'string'), 'integer', 'int')
FROM e JOIN a USING (ordinal) WHERE e.kind != a.kind

WITH described AS (
    SELECT *, coalesce(array_to_string(list_sort(list_distinct([
        entry.meta_key || '=' || coalesce(entry.meta_value, '')
        FOR entry IN metadata IF entry.meta_key != '__autoGeneratedAlias'
    ])), ';'), '') AS entries
    FROM catalog_columns
),
e AS (FROM described WHERE NOT ends_with(table_name, '_vpc')),
a AS (SELECT * REPLACE (left(table_name, -4) AS table_name) FROM described WHERE ends_with(table_name, '_vpc')),
compared AS (
    SELECT table_name, ordinal, 'presence' AS attribute, e.column_name AS expected_value, a.column_name AS actual_value
    FROM e FULL JOIN a USING (table_name, ordinal) WHERE e.column_id IS NULL OR a.column_id IS NULL
    UNION ALL
    SELECT
        table_name,
        ordinal,
        unnest(['name', 'type', 'nullable', 'metadata']),
        unnest([e.column_name, e.data_type, e.is_nullable::TEXT, e.entries]),
        unnest([a.column_name, a.data_type, a.is_nullable::TEXT, a.entries])
    FROM e JOIN a USING (table_name, ordinal)
)
SELECT * FROM compared SEMI JOIN e USING (table_name) SEMI JOIN a USING (table_name)
WHERE expected_value IS DISTINCT FROM actual_value

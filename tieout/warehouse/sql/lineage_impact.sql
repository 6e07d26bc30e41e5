WITH RECURSIVE e AS (FROM catalog_columns WHERE NOT ends_with(table_name, '_vpc')),
a AS (SELECT * REPLACE (left(table_name, -4) AS table_name) FROM catalog_columns WHERE ends_with(table_name, '_vpc')),
broken AS (
    SELECT DISTINCT table_name FROM e FULL JOIN a USING (table_name, ordinal, column_name, data_type)
    WHERE (e.column_id IS NULL OR a.column_id IS NULL) AND table_name IN (SELECT table_name FROM e)
),
reached(table_name, hops, cause_table) USING KEY (table_name) AS (
    SELECT table_name, 0, table_name FROM broken
    UNION ALL
    SELECT e.table_name, min(reached.hops) + 1, min(reached.cause_table)
    FROM reached JOIN e ON e.source_table = reached.table_name
    WHERE e.table_name NOT IN (SELECT table_name FROM recurring.reached)
    GROUP BY e.table_name
)
SELECT * FROM reached

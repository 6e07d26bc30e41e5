WITH described AS (
    SELECT *,
        translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        list_position(['tinyint', 'smallint', 'int', 'bigint'], data_type) AS integer_rank,
        try_cast(regexp_extract(data_type, '^decimal\((\d+),(\d+)\)$', 1) AS INT) AS p,
        try_cast(regexp_extract(data_type, '^decimal\((\d+),(\d+)\)$', 2) AS INT) AS s
    FROM catalog_columns
),
e AS (FROM described WHERE NOT ends_with(table_name, '_vpc')),
a AS (SELECT * REPLACE (left(table_name, -4) AS table_name) FROM described WHERE ends_with(table_name, '_vpc')),
counted AS (
    SELECT
        table_name,
        count(e.column_id) > 0 AS has_legacy,
        count(a.column_id) > 0 AS has_copy,
        count(*) FILTER (a.column_id IS NULL) AS dropped,
        count(*) FILTER (e.column_id IS NULL) AS added,
        count(DISTINCT e.column_id) - dropped - count(DISTINCT e.column_id) FILTER (
            (a.is_nullable OR NOT e.is_nullable) AND (
                a.data_type = e.data_type
                OR a.integer_rank > e.integer_rank
                OR (e.data_type = 'float' AND a.data_type = 'double')
                OR (a.s >= e.s AND a.p - a.s >= e.p - e.s)
            )
        ) AS unsafe
    FROM e FULL JOIN a USING (table_name, folded)
    GROUP BY table_name
)
SELECT
    table_name,
    if(has_legacy AND has_copy, dropped, NULL) AS n_dropped,
    if(has_legacy AND has_copy, added, NULL) AS n_added,
    if(has_legacy AND has_copy, unsafe, NULL) AS n_unsafe,
    CASE
        WHEN NOT has_copy THEN 'no_copy'
        WHEN NOT has_legacy THEN 'no_legacy'
        WHEN dropped > 0 OR unsafe > 0 THEN 'breaking'
        ELSE 'compatible'
    END AS verdict
FROM counted

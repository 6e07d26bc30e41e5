WITH shapes AS (
    SELECT
        'invoice_lines' AS table_name,
        (SELECT count(*) FROM invoice_lines) AS legacy_rows,
        (SELECT count(*) FROM invoice_lines_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE invoice_lines_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'accounts' AS table_name,
        (SELECT count(*) FROM accounts) AS legacy_rows,
        (SELECT count(*) FROM accounts_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE accounts)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE accounts_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'demand_scores' AS table_name,
        (SELECT count(*) FROM demand_scores) AS legacy_rows,
        (SELECT count(*) FROM demand_scores_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE demand_scores)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE demand_scores_vpc)) AS copy_fields
    UNION ALL
    SELECT
        'payments' AS table_name,
        (SELECT count(*) FROM payments) AS legacy_rows,
        (SELECT count(*) FROM payments_vpc) AS copy_rows,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE payments)) AS legacy_fields,
        (SELECT list((column_name, column_type)) FROM (DESCRIBE payments_vpc)) AS copy_fields
),
matched(table_name, n_equal) AS (
    SELECT 'invoice_lines', count(*) FROM (FROM invoice_lines INTERSECT ALL FROM invoice_lines_vpc)
    UNION ALL
    SELECT 'accounts', count(*) FROM (FROM accounts INTERSECT ALL FROM accounts_vpc)
    UNION ALL
    SELECT 'demand_scores', count(*) FROM (FROM demand_scores INTERSECT ALL FROM demand_scores_vpc)
),
listed AS (
    SELECT table_name, row_number() OVER (ORDER BY min(list_position)) AS turn
    FROM process_tables WHERE process_name = 'month_end_close' GROUP BY table_name
)
SELECT
    table_name,
    if(turn <= 2, 1, 2) AS attempt,
    CASE
        WHEN copy_rows IS NULL THEN 'error'
        WHEN copy_fields != legacy_fields THEN 'schema_drift'
        WHEN greatest(copy_rows, legacy_rows) > n_equal THEN 'different'
        ELSE 'equal'
    END AS verdict,
    copy_rows - n_equal AS n_missing,
    legacy_rows - n_equal AS n_unexpected
FROM listed LEFT JOIN shapes USING (table_name) LEFT JOIN matched USING (table_name)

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
)
SELECT
    table_name,
    legacy_rows AS n_expected,
    copy_rows AS n_actual,
    legacy_rows = copy_rows AS counts_equal,
    legacy_fields = copy_fields AS schemas_equal,
    counts_equal AND schemas_equal AS passed
FROM shapes

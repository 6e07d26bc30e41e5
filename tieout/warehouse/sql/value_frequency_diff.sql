WITH lines AS (SELECT 'expected' AS side, * FROM invoice_lines UNION ALL SELECT 'actual', * FROM invoice_lines_vpc)
SELECT
    column_name,
    code,
    count(*) FILTER (side = 'expected') AS n_expected,
    count(*) FILTER (side = 'actual') AS n_actual,
    CASE WHEN n_actual = 0 THEN 'vanished' WHEN n_expected = 0 THEN 'appeared' ELSE 'shifted' END AS kind
FROM lines UNPIVOT INCLUDE NULLS (code FOR column_name IN (sku, depot, currency))
GROUP BY column_name, code HAVING n_expected != n_actual
